-- New sales per load day and days since the purchase.
WITH arrivals AS (
    SELECT * FROM ${daily_sales}
    QUALIFY data_particao = min(data_particao) OVER (PARTITION BY produto, data_compra, vendedor)
)
SELECT data_particao, (data_particao - data_compra)::INTEGER AS atraso_dias,
       count(*) AS total_pedidos,
       coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas
FROM arrivals
WHERE data_compra IS NOT NULL AND data_particao > (SELECT min(data_particao) FROM raw_produtos)
GROUP BY ALL
