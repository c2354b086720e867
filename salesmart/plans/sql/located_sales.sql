-- Silver with repaired points, region and distance from the origin.
WITH flagged AS (
    SELECT sale.*, estados.lat AS centre_lat, estados.lon AS centre_lon,
           uf IS NOT NULL
               AND (sale.lat BETWEEN -33 AND 5 AND sale.lon BETWEEN -74 AND -32) IS NOT TRUE
               AS coordenada_aproximada,
           coalesce(estados.regiao, 'Outros') AS regiao
    FROM produtos_clean AS sale LEFT JOIN estados ON upper(estado) = uf
),
repaired AS (
    SELECT * EXCLUDE (centre_lat, centre_lon)
             REPLACE (if(coordenada_aproximada, centre_lat, lat) AS lat,
                      if(coordenada_aproximada, centre_lon, lon) AS lon)
    FROM flagged
)
SELECT *,
       2 * asin(sqrt(pow(sin(radians(lat + 23.55) / 2), 2)
           + cos(radians(-23.55)) * cos(radians(lat)) * pow(sin(radians(lon + 46.64) / 2), 2)))
           * 6371 AS distancia_sp_km
FROM repaired
