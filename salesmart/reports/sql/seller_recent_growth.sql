-- Each seller's recent sales against all their earlier ones.
WITH sales AS (
    SELECT *, data_compra >= max(data_compra) OVER () - 30 AS recent FROM produtos_clean
)
SELECT vendedor,
       coalesce(sum(if(recent, preco, 0)::DECIMAL(38, 6))::DOUBLE, 0) AS vendas_recentes,
       coalesce(sum(if(NOT recent, preco, 0)::DECIMAL(38, 6))::DOUBLE, 0) AS vendas_anteriores,
       count(*) FILTER (recent) AS pedidos_recentes,
       count(*) FILTER (NOT recent) AS pedidos_anteriores,
       CASE WHEN pedidos_recentes > 0 AND pedidos_anteriores > 0
            THEN (vendas_recentes / nullif(vendas_anteriores, 0) - 1) * 100
       END AS crescimento_vendas_30d,
       CASE WHEN pedidos_recentes > 0 AND pedidos_anteriores > 0
            THEN (pedidos_recentes / pedidos_anteriores - 1) * 100
       END AS crescimento_pedidos_30d
FROM sales
WHERE vendedor IS NOT NULL
GROUP BY vendedor
