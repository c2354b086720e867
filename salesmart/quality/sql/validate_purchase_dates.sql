-- Valid, missing and malformed purchase dates per load day.
SELECT data_particao, count(data_compra) AS validas,
       count(*) FILTER (data_compra IS NULL AND NOT malformed) AS ausentes,
       count(*) FILTER (malformed) AS malformadas,
       min(bronze_id) FILTER (malformed) AS primeiro_id_malformado,
       min(data_compra) AS periodo_inicio, max(data_compra) AS periodo_fim,
       NOT bool_or(malformed) AS aprovado
FROM ${cleaned_records}
GROUP BY data_particao
