-- Sales per state, region and overall, with each level's share of its parent.
WITH levels AS (
    SELECT ['state', 'region', NULL, 'total'][grouping(regiao, estado) + 1] AS nivel, regiao,
           estado,
           count(*) AS total_pedidos,
           coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
           count(DISTINCT vendedor) AS total_vendedores
    FROM ${located_sales}
    GROUP BY ROLLUP (regiao, estado)
    HAVING count(*) > 0
)
SELECT child.*, child.total_vendas / nullif(parent.total_vendas, 0) * 100 AS participacao_vendas
FROM levels AS child
LEFT JOIN levels AS parent
  ON parent.nivel = CASE child.nivel WHEN 'state' THEN 'region' WHEN 'region' THEN 'total' END
 AND (parent.nivel = 'total' OR parent.regiao = child.regiao)
