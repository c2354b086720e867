-- Files, bad files, records and late files per hour of landing.
SELECT date_trunc('hour', landed_at) AS hora, count(*) AS arquivos,
       count(*) FILTER (veredito != 'ok') AS arquivos_invalidos,
       coalesce(sum(registros), 0)::BIGINT AS registros,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 5 MINUTE) AS arquivos_atrasados
FROM ${validate_payloads}
JOIN (SELECT DISTINCT payload_id, landed_at FROM api_payloads) USING (payload_id)
GROUP BY hora
