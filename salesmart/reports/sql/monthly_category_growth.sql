-- Each category's monthly revenue against the month before and the year before.
WITH months AS (
    SELECT categoria, date_trunc('month', data_compra) AS month,
           coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS revenue
    FROM produtos_clean
    WHERE categoria IS NOT NULL AND data_compra IS NOT NULL
    GROUP BY ALL
)
SELECT this.categoria, strftime(this.month, '%Y-%m') AS ano_mes, this.revenue AS total_vendas,
       (sum(this.revenue::DECIMAL(38, 6))
           OVER (PARTITION BY this.categoria, year(this.month) ORDER BY this.month))::DOUBLE
           AS acumulado_ano,
       (this.revenue / nullif(last_month.revenue, 0) - 1) * 100 AS crescimento_mensal,
       (this.revenue / nullif(last_year.revenue, 0) - 1) * 100 AS crescimento_anual
FROM months AS this
LEFT JOIN months AS last_month
  ON last_month.categoria = this.categoria AND last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
  ON last_year.categoria = this.categoria AND last_year.month = this.month - INTERVAL 1 YEAR
