-- What each load day of bronze holds.
SELECT data_particao, count(*) AS linhas, min(id) AS primeiro_id, max(id) AS ultimo_id,
       max(ingestion_time) AS ultima_ingestao
FROM raw_produtos
GROUP BY data_particao
