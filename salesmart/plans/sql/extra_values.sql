-- The values under undeclared keys in all bronze documents.
SELECT id AS bronze_id, caminho AS coluna, tipo,
       CASE WHEN tipo IN ('string', 'boolean') THEN value ->> '$' END AS texto,
       CASE tipo WHEN 'number' THEN value::DOUBLE
                 WHEN 'array' THEN json_array_length(value) END AS numero,
       CASE tipo WHEN 'array' THEN json(value)::VARCHAR END AS elements
FROM ${document_paths}
WHERE tipo NOT IN ('object', 'null')
  AND top_key NOT IN ('Produto', 'Categoria do Produto', 'Vendedor', 'Local da compra',
                      'Tipo de pagamento', 'Data da Compra', 'Preço', 'Frete',
                      'Avaliação da compra', 'Quantidade de parcelas', 'lat', 'lon')
