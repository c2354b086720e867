-- Each product's priced sales in a month, beside those of the calendar month before.
WITH months AS (
    SELECT categoria, produto, date_trunc('month', data_compra) AS month, count(*) AS sales,
           sum(preco::DECIMAL(38, 6)) AS revenue, avg(ln(preco)) AS log_price
    FROM produtos_clean
    WHERE categoria IS NOT NULL AND produto IS NOT NULL AND data_compra IS NOT NULL AND preco > 0
    GROUP BY ALL
),
shifted AS (
    SELECT categoria, produto, month + INTERVAL 1 MONTH AS month, sales AS sales_before,
           revenue AS revenue_before, log_price AS log_price_before
    FROM months
    QUALIFY months.month < max(months.month) OVER ()
)
SELECT *, strftime(month, '%Y-%m') AS ano_mes
FROM months FULL JOIN shifted USING (categoria, produto, month)
