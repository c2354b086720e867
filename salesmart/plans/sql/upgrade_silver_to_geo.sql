-- The geography of standing silver.
SELECT bronze_id, estado, lat, lon, coordenada_aproximada, regiao, distancia_sp_km
FROM ${located_sales}
