-- Every key of the bronze documents at any depth of nested objects.
WITH RECURSIVE paths(id, data_particao, top_key, caminho, value) AS (
    SELECT id, data_particao, NULL::VARCHAR, NULL::VARCHAR, data::JSON FROM raw_produtos
    UNION ALL
    SELECT parent.id, parent.data_particao, coalesce(top_key, entry.key),
           concat_ws('.', caminho, entry.key), arg_max(entry.value, entry.id)
    FROM (SELECT * FROM paths WHERE json_type(value) = 'OBJECT') AS parent,
         json_each(parent.value) AS entry
    GROUP BY parent.id, parent.data_particao, top_key, caminho, entry.key
)
SELECT *,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string'
                             WHEN 'BIGINT' THEN 'number'
                             WHEN 'UBIGINT' THEN 'number'
                             WHEN 'DOUBLE' THEN 'number'
                             ELSE lower(json_type(value)) END AS tipo
FROM paths
WHERE caminho IS NOT NULL
