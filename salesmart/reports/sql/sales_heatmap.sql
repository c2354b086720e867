-- Sales per map cell at three zoom levels.
SELECT celulas_por_grau, floor(lat * celulas_por_grau)::INTEGER AS linha,
       floor(lon * celulas_por_grau)::INTEGER AS coluna, count(*) AS total_pedidos,
       coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
       sum(lat::DECIMAL(38, 6))::DOUBLE / count(lat) AS latitude,
       sum(lon::DECIMAL(38, 6))::DOUBLE / count(lon) AS longitude
FROM (SELECT *, unnest([1, 4, 16]) AS celulas_por_grau FROM produtos_clean)
WHERE lat BETWEEN -33 AND 5 AND lon BETWEEN -74 AND -32
GROUP BY ALL
