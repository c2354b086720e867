-- The differences between each load day's sales and those of the day before.
WITH sales AS (
    SELECT *, {produto: produto, data_compra: data_compra, vendedor: vendedor} AS sale_key,
           (categoria, estado, tipo_pagamento, preco, frete, avaliacao, parcelas, lat, lon)
               AS details
    FROM ${daily_sales} JOIN ${load_days} USING (data_particao)
)
SELECT coalesce(later.data_particao, earlier.next_day) AS data_particao,
       unnest(coalesce(later.sale_key, earlier.sale_key)),
       CASE WHEN earlier.bronze_id IS NULL THEN 'added'
            WHEN later.bronze_id IS NULL THEN 'removed'
            ELSE 'changed' END AS mudanca,
       earlier.preco AS preco_antes, later.preco AS preco_depois
FROM (FROM sales WHERE next_day IS NOT NULL) AS earlier
FULL JOIN (FROM sales WHERE previous_day IS NOT NULL) AS later
  ON later.data_particao = earlier.next_day AND later.sale_key IS NOT DISTINCT FROM earlier.sale_key
WHERE later.details IS DISTINCT FROM earlier.details
