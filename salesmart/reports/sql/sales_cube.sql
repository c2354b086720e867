-- Sales for every subset of month, category, state and payment type.
SELECT grouping(ano_mes, categoria, estado, tipo_pagamento)::INTEGER AS nivel,
       ano_mes, categoria, estado, tipo_pagamento, count(*) AS total_pedidos,
       count(preco) AS qtd_vendas, coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
       sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) AS avaliacao_media
FROM (SELECT *, coalesce(strftime(data_compra, '%Y-%m'), 'NaT') AS ano_mes FROM produtos_clean)
GROUP BY CUBE (ano_mes, categoria, estado, tipo_pagamento)
HAVING count(*) > 0
