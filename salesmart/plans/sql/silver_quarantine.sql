-- Where each bronze row goes when no day is refused.
WITH grouped AS (
    SELECT *,
           CASE WHEN is_object AND NOT malformed THEN min(bronze_id) OVER (
               PARTITION BY is_object, malformed, data_particao, produto, data_compra, vendedor)
           END AS id_mantido
    FROM ${cleaned_records}
)
SELECT bronze_id AS id, data_particao,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN malformed THEN 'malformed_date'
            WHEN bronze_id != id_mantido THEN 'duplicate'
            ELSE 'kept' END AS destino,
       id_mantido
FROM grouped
