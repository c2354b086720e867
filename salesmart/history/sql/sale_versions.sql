-- Unbroken runs of load days on which a sale looked the same.
WITH sales AS (
    SELECT *,
           day_number - row_number() OVER (
               PARTITION BY produto, data_compra, vendedor, categoria, estado, tipo_pagamento,
                            preco, frete, avaliacao, parcelas, lat, lon
               ORDER BY day_number) AS run
    FROM ${daily_sales} JOIN ${load_days} USING (data_particao)
)
SELECT produto, data_compra, vendedor,
       row_number()
           OVER (PARTITION BY produto, data_compra, vendedor ORDER BY min(day_number))::INTEGER
           AS versao,
       min(data_particao) AS valido_de, arg_max_null(next_day, day_number) AS valido_ate,
       arg_min(bronze_id, day_number) AS bronze_id, categoria, preco, frete, avaliacao
FROM sales
GROUP BY produto, data_compra, vendedor, categoria, estado, tipo_pagamento, preco, frete, avaliacao,
         parcelas, lat, lon, run
