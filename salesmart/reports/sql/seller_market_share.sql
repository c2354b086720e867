-- The leading seller and the concentration of each category and month.
WITH sellers AS (
    SELECT categoria, strftime(data_compra, '%Y-%m') AS ano_mes, vendedor,
           round_even(sum(preco::DECIMAL(38, 6))::DOUBLE * 100, 0) / 100 AS revenue
    FROM produtos_clean
    WHERE categoria IS NOT NULL AND vendedor IS NOT NULL AND data_compra IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *,
           revenue / (sum(revenue::DECIMAL(38, 6)) OVER (PARTITION BY categoria, ano_mes))::DOUBLE
               * 100 AS share
    FROM sellers
    WHERE revenue > 0
)
SELECT categoria, ano_mes, count(*) AS total_vendedores,
       sum(revenue::DECIMAL(38, 6))::DOUBLE AS total_vendas,
       first(vendedor ORDER BY revenue DESC, vendedor) AS lider, max(share) AS participacao_lider,
       sum(share * share) AS concentracao
FROM shares
GROUP BY categoria, ano_mes
