-- Malformed, distinct and duplicate rows per load day.
SELECT data_particao, count(*) AS linhas, count(*) FILTER (malformed) AS malformadas,
       count(DISTINCT (produto, data_compra, vendedor)) FILTER (NOT malformed) AS vendas_distintas,
       linhas - malformadas - vendas_distintas AS duplicatas
FROM ${cleaned_records}
GROUP BY data_particao
