-- Each landed file's verdict, and whether all files of its snapshot are good.
WITH checked AS (
    SELECT DISTINCT payload_id, data_particao, fetched_at,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) != 'ARRAY' THEN 'not_array'
                WHEN json_array_length(body) = 0 THEN 'empty'
                ELSE 'ok' END AS veredito,
           CASE WHEN veredito = 'ok' THEN json_array_length(body)::BIGINT END AS registros
    FROM api_payloads
)
SELECT *, bool_and(veredito = 'ok') OVER (PARTITION BY data_particao, fetched_at) AS snapshot_aceito
FROM checked
