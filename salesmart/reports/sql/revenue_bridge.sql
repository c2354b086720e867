-- Each category's change in monthly revenue by volume, price, new and lost products.
SELECT categoria, ano_mes, coalesce(sum(revenue_before), 0)::DOUBLE AS vendas_anteriores,
       round_even(coalesce(sum(((sales - sales_before) * revenue_before::DOUBLE / sales_before)
           ::DECIMAL(38, 9)), 0)::DOUBLE * 100, 0) / 100 AS efeito_volume,
       (coalesce(sum(revenue - revenue_before), 0) - efeito_volume::DECIMAL(38, 6))::DOUBLE
           AS efeito_preco,
       sum(if(sales_before IS NULL, revenue, 0))::DOUBLE AS efeito_entradas,
       sum(if(sales IS NULL, -revenue_before, 0))::DOUBLE AS efeito_saidas,
       coalesce(sum(revenue), 0)::DOUBLE AS total_vendas
FROM ${product_months}
GROUP BY categoria, ano_mes
