-- Sales per state and purchase week.
SELECT estado, date_trunc('week', data_compra)::DATE AS semana, count(*) AS total_pedidos,
       coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
       sum(frete::DECIMAL(38, 6))::DOUBLE / count(frete) AS frete_medio
FROM produtos_clean
WHERE estado IS NOT NULL AND data_compra IS NOT NULL
GROUP BY ALL
