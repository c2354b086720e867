-- The outcome and counts of a run for every landed day.
WITH raw_produtos AS ${chosen_records},
days AS (
    SELECT data_particao, count(*) AS records, bool_or(malformed) AS refused,
           count(DISTINCT (produto, data_compra, vendedor)) AS sales
    FROM ${cleaned_records}
    GROUP BY data_particao
)
SELECT data_particao,
       CASE WHEN records IS NULL THEN 'no_snapshot' WHEN refused THEN 'malformed_date' ELSE 'ok' END
           AS situacao,
       coalesce(records, 0) AS registros_extraidos,
       if(situacao = 'ok', sales, 0) AS registros_processados,
       if(situacao = 'ok', 4, 0)::BIGINT AS marts_criados,
       if(situacao = 'ok', 1, 0)::BIGINT AS mart_geografico_criado,
       if(situacao = 'ok', 3, 0)::BIGINT AS kpis_criados
FROM (SELECT DISTINCT data_particao FROM api_payloads) LEFT JOIN days USING (data_particao)
