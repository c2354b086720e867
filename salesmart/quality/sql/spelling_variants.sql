-- The raw spellings of the text fields.
SELECT campo, raw AS valor_bruto, as_text AS valor_limpo, count(*) AS ocorrencias,
       count(*) OVER (PARTITION BY campo, as_text) AS grafias
FROM ${raw_values}
WHERE campo IN ('produto', 'categoria', 'vendedor', 'estado', 'tipo_pagamento')
  AND as_text IS NOT NULL
GROUP BY campo, raw, as_text
