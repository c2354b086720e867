-- How often, and on which load days, each key path has each JSON type.
SELECT caminho, tipo, count(DISTINCT id) AS documentos, count(DISTINCT data_particao) AS dias,
       min(data_particao) AS primeiro_dia, max(data_particao) AS ultimo_dia
FROM ${document_paths}
GROUP BY caminho, tipo
