-- Every bronze row with its cleaned sale fields.
WITH fields AS (
    SELECT id,
           max(as_text) FILTER (campo = 'produto') AS produto,
           max(as_text) FILTER (campo = 'categoria') AS categoria,
           max(as_text) FILTER (campo = 'vendedor') AS vendedor,
           max(as_text) FILTER (campo = 'estado') AS estado,
           max(as_text) FILTER (campo = 'tipo_pagamento') AS tipo_pagamento,
           max(as_date) FILTER (campo = 'data_compra') AS data_compra,
           max(as_number) FILTER (campo = 'preco') AS preco,
           max(as_number) FILTER (campo = 'frete') AS frete,
           max(as_number) FILTER (campo = 'avaliacao') AS avaliacao,
           max(as_number) FILTER (campo = 'parcelas') AS parcelas,
           max(as_number) FILTER (campo = 'lat') AS lat,
           max(as_number) FILTER (campo = 'lon') AS lon,
           bool_or(campo = 'data_compra' AND raw != '' AND as_date IS NULL) AS malformed
    FROM ${raw_values}
    GROUP BY id
)
SELECT data_particao, id AS bronze_id, fields.* EXCLUDE (id, malformed),
       coalesce(malformed, false) AS malformed, json_type(data) = 'OBJECT' AS is_object
FROM raw_produtos LEFT JOIN fields USING (id)
