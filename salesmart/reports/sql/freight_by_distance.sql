-- Freight and ratings per region and distance band.
SELECT regiao, (floor(distancia_sp_km / 250) * 250)::INTEGER AS faixa_km, count(*) AS total_pedidos,
       count(*) FILTER (coordenada_aproximada) AS pedidos_aproximados,
       sum(frete::DECIMAL(38, 6))::DOUBLE / count(frete) AS frete_medio,
       sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) AS avaliacao_media,
       (sum(frete::DECIMAL(38, 6)) FILTER (preco IS NOT NULL))::DOUBLE
           / nullif(sum(preco::DECIMAL(38, 6)) FILTER (frete IS NOT NULL), 0)::DOUBLE * 100
           AS frete_percentual
FROM ${located_sales}
WHERE lat BETWEEN -33 AND 5 AND lon BETWEEN -74 AND -32
GROUP BY ALL
