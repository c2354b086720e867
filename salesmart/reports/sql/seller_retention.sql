-- Active sellers per month of first sale and months since.
WITH sales AS (
    SELECT *, min(data_compra) OVER (PARTITION BY vendedor) AS first_sale,
           strftime(first_sale, '%Y-%m') AS coorte
    FROM produtos_clean
    WHERE vendedor IS NOT NULL AND data_compra IS NOT NULL
),
cohorts AS (SELECT coorte, count(DISTINCT vendedor) AS sellers FROM sales GROUP BY coorte)
SELECT coorte, date_diff('month', first_sale, data_compra)::INTEGER AS meses,
       count(DISTINCT vendedor) AS total_vendedores,
       coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
       total_vendedores / sellers * 100 AS retencao
FROM sales JOIN cohorts USING (coorte)
GROUP BY coorte, meses, sellers
