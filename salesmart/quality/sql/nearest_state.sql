-- The nearest state centre of each sale on the map.
WITH centres AS (SELECT list(estados) AS all_centres FROM estados),
nearest AS (
    SELECT bronze_id, estado, (FROM centres) AS candidates, lat, lon
    FROM produtos_clean
    WHERE lat BETWEEN -33 AND 5 AND lon BETWEEN -74 AND -32
),
measured AS (
    SELECT bronze_id, estado,
           list_min(list_transform(candidates, lambda centre: {
               km: 2 * asin(sqrt(pow(sin(radians(lat - centre.lat) / 2), 2)
                   + cos(radians(centre.lat)) * cos(radians(lat))
                   * pow(sin(radians(lon - centre.lon) / 2), 2))) * 6371,
               uf: centre.uf})) AS best
    FROM nearest
)
SELECT bronze_id, estado, best.uf AS uf_proxima, best.km AS distancia_km,
       CASE WHEN upper(estado) = best.uf THEN 'match'
            WHEN upper(estado) IN (SELECT uf FROM estados) THEN 'mismatch'
            ELSE 'unknown' END AS situacao
FROM measured
