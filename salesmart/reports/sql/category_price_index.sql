-- A chained index of the geometric mean price change of the products sold in successive months.
WITH links AS (
    SELECT categoria, ano_mes, count(sales_before) AS produtos_comparados,
           exp(avg(log_price - log_price_before)) AS link
    FROM ${product_months}
    WHERE sales IS NOT NULL
    GROUP BY ALL
)
SELECT categoria, ano_mes, produtos_comparados,
       round_even((link - 1) * 100 * 10000, 0) / 10000 AS variacao_mensal,
       round_even(product(coalesce(link, 1)) OVER (PARTITION BY categoria ORDER BY ano_mes)
           * 100 * 10000, 0) / 10000 AS indice
FROM links
