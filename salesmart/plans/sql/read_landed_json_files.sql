-- The elements of every landed file that is a JSON array.
WITH arrays AS (
    SELECT DISTINCT data_particao, fetched_at, payload_id,
           try(json_extract(body, '$[*]')) AS elements
    FROM api_payloads
    WHERE http_status < 400
),
records AS (
    SELECT * EXCLUDE (elements), (generate_subscripts(elements, 1) - 1)::INTEGER AS posicao,
           unnest(elements) AS data
    FROM arrays
),
raw_produtos AS (SELECT *, row_number() OVER (ORDER BY payload_id, posicao) AS id FROM records)
SELECT record.data_particao, fetched_at, payload_id, posicao,
       max(raw) FILTER (campo = 'produto' AND as_text IS NOT NULL) AS produto,
       max(raw) FILTER (campo = 'data_compra' AND as_text IS NOT NULL) AS data_texto,
       max(as_number) FILTER (campo = 'preco') AS preco
FROM raw_produtos AS record LEFT JOIN ${raw_values} USING (id)
GROUP BY ALL
