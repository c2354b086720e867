-- A gapless daily series per state with trailing revenue.
WITH sales AS (FROM produtos_clean WHERE estado IS NOT NULL AND data_compra IS NOT NULL),
calendar AS (
    SELECT estado,
           unnest((SELECT generate_series(min(data_compra), max(data_compra), INTERVAL 1 DAY)
                   FROM sales))::DATE AS data_compra
    FROM (SELECT DISTINCT estado FROM sales)
),
days AS (
    SELECT estado, data_compra AS dia, count(bronze_id) AS total_pedidos,
           coalesce(sum(preco::DECIMAL(38, 6)), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (estado, data_compra)
    GROUP BY ALL
)
SELECT estado, dia, total_pedidos, revenue::DOUBLE AS total_vendas,
       (sum(revenue) OVER (series ROWS 29 PRECEDING))::DOUBLE AS vendas_30d,
       coalesce(sum(revenue) OVER (series ROWS BETWEEN 59 PRECEDING AND 30 PRECEDING), 0)::DOUBLE
           AS vendas_30d_anteriores,
       (vendas_30d / nullif(vendas_30d_anteriores, 0) - 1) * 100 AS crescimento
FROM days
WINDOW series AS (PARTITION BY estado ORDER BY dia)
