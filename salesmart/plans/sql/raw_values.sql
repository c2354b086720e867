-- One row per key of each bronze document that is an object, with its cleaned forms.
WITH last_per_key AS (
    SELECT record.id, record.data_particao, entry.key, arg_max(entry.value, entry.id) AS value
    FROM raw_produtos AS record, json_each(record.data) AS entry
    WHERE json_type(record.data) = 'OBJECT'
    GROUP BY ALL
),
fields(campo, key) AS (
    VALUES ('produto', 'Produto'), ('categoria', 'Categoria do Produto'), ('vendedor', 'Vendedor'),
           ('estado', 'Local da compra'), ('tipo_pagamento', 'Tipo de pagamento'),
           ('data_compra', 'Data da Compra'), ('preco', 'Preço'), ('frete', 'Frete'),
           ('avaliacao', 'Avaliação da compra'), ('parcelas', 'Quantidade de parcelas'),
           ('lat', 'lat'), ('lon', 'lon')
),
spelt AS (
    SELECT id, data_particao, campo, value ->> '$' AS raw,
           CASE WHEN json_type(value) = 'VARCHAR' THEN
               regexp_replace(raw, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
           END AS stripped
    FROM last_per_key JOIN fields USING (key)
)
SELECT id, data_particao, campo, raw,
       CASE WHEN stripped = '' THEN '' ELSE array_to_string(list_transform(
           regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]+'),
           lambda run: upper(run[1]) || lower(run[2:])), '') END AS as_text,
       CASE WHEN regexp_full_match(raw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
             AND isfinite(try_cast(raw AS DOUBLE)) THEN try_cast(raw AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(raw, '\d{1,2}/\d{1,2}/\d{4}') AND raw NOT LIKE '%/0000'
            THEN try_strptime(raw, '%d/%m/%Y')::DATE END AS as_date
FROM spelt
