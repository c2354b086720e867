-- Absent, empty, usable and unreadable values per load day and field.
WITH day_fields AS (
    SELECT data_particao, count(*) AS records,
           unnest(['produto', 'categoria', 'vendedor', 'estado', 'tipo_pagamento', 'data_compra',
                   'preco', 'frete', 'avaliacao', 'parcelas', 'lat', 'lon']) AS campo
    FROM raw_produtos
    GROUP BY data_particao
),
present AS (
    SELECT data_particao, campo, coalesce(raw, '') = '' AS is_empty,
           CASE WHEN campo = 'data_compra' THEN as_date IS NOT NULL
                WHEN campo IN ('preco', 'frete', 'avaliacao', 'parcelas', 'lat', 'lon')
                    THEN as_number IS NOT NULL
                ELSE as_text IS NOT NULL END AS readable
    FROM ${raw_values}
)
SELECT data_particao, campo, records - count(is_empty) AS ausentes,
       count(*) FILTER (is_empty) AS vazios,
       count(*) FILTER (NOT is_empty AND readable) AS validos,
       count(*) FILTER (NOT is_empty AND NOT readable) AS invalidos
FROM day_fields LEFT JOIN present USING (data_particao, campo)
GROUP BY data_particao, campo, records
