-- The condition of each state's points.
WITH points AS (
    SELECT estado, preco,
           CASE WHEN lat IS NULL OR lon IS NULL THEN 'incomplete'
                WHEN lat BETWEEN -33 AND 5 AND lon BETWEEN -74 AND -32 THEN 'valid'
                ELSE 'abroad' END AS kind
    FROM produtos_clean
)
SELECT estado, coalesce(regiao, 'Outros') AS regiao,
       count(*) FILTER (kind = 'valid') AS validas,
       count(*) FILTER (kind = 'incomplete') AS incompletas,
       count(*) FILTER (kind = 'abroad') AS fora_da_area,
       count(*) FILTER (kind != 'valid' AND uf IS NOT NULL) AS reparadas,
       coalesce(sum(if(kind != 'valid' AND uf IS NULL, preco, 0)::DECIMAL(38, 6))::DOUBLE, 0)
           AS vendas_fora_do_mapa
FROM points LEFT JOIN estados ON upper(estado) = uf
GROUP BY ALL
