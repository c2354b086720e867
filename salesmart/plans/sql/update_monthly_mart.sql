-- The monthly mart over merged silver, and which months the merge touched.
WITH merged AS ${upsert_silver},
rebuilt AS (WITH produtos_clean AS (FROM merged) SELECT * FROM ${mart_sales_by_month})
SELECT *,
       ano_mes IN (SELECT coalesce(strftime(data_compra, '%Y-%m'), 'NaT')
                   FROM merged WHERE acao IN ('inserted', 'updated')) AS reescrito
FROM rebuilt
