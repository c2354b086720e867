-- The array elements of each load day's newest accepted snapshot, numbered in load order.
WITH chosen AS (
    SELECT payload_id
    FROM ${validate_payloads}
    WHERE snapshot_aceito
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY data_particao)
),
arrays AS (
    SELECT DISTINCT data_particao, payload_id, try(json_extract(body, '$[*]')) AS elements
    FROM api_payloads SEMI JOIN chosen USING (payload_id)
),
records AS (
    SELECT data_particao, payload_id, (generate_subscripts(elements, 1) - 1)::INTEGER AS posicao,
           unnest(elements)::VARCHAR AS data
    FROM arrays
)
SELECT *, row_number() OVER (ORDER BY payload_id, posicao) AS id
FROM records
