-- Each month's sales per payment type.
SELECT coalesce(strftime(data_compra, '%Y-%m'), 'NaT') AS ano_mes, tipo_pagamento,
       count(*) AS total_pedidos, count(*) FILTER (parcelas > 1) AS pedidos_parcelados,
       coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
       sum(preco::DECIMAL(38, 6))::DOUBLE / count(preco) AS ticket_medio,
       sum(parcelas::DECIMAL(38, 6))::DOUBLE / count(parcelas) AS parcelas_media,
       total_vendas / nullif(sum(sum(preco::DECIMAL(38, 6))) OVER (PARTITION BY ano_mes), 0)::DOUBLE
           * 100 AS participacao_vendas
FROM produtos_clean
WHERE tipo_pagamento IS NOT NULL
GROUP BY ano_mes, tipo_pagamento
