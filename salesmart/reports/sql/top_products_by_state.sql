-- Each state's twenty products with the highest revenue.
WITH products AS (
    SELECT estado, produto,
           round_even(coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) * 100, 0) / 100
               AS total_vendas,
           count(preco) AS qtd_vendas
    FROM produtos_clean
    WHERE estado IS NOT NULL AND produto IS NOT NULL
    GROUP BY ALL
)
SELECT estado,
       row_number() OVER (PARTITION BY estado ORDER BY total_vendas DESC, produto)::INTEGER
           AS posicao,
       produto, total_vendas, qtd_vendas,
       total_vendas / nullif(sum(total_vendas::DECIMAL(38, 6))
           OVER (PARTITION BY estado), 0)::DOUBLE
           * 100 AS participacao_vendas
FROM products
QUALIFY posicao <= 20
