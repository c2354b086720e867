-- Each month's revenue per snapshot, against the previous snapshot.
WITH reported AS (
    SELECT data_particao, coalesce(strftime(data_compra, '%Y-%m'), 'NaT') AS ano_mes,
           round_even(coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) * 100, 0) / 100
               AS total_vendas,
           count(preco) AS qtd_vendas
    FROM ${daily_sales}
    GROUP BY ALL
)
SELECT later.*,
       CASE WHEN previous_day IS NOT NULL THEN
           round_even((later.total_vendas - coalesce(earlier.total_vendas, 0)) * 100, 0) / 100
       END AS variacao
FROM reported AS later
JOIN ${load_days} AS days ON days.data_particao = later.data_particao
LEFT JOIN reported AS earlier
  ON earlier.data_particao = previous_day AND earlier.ano_mes = later.ano_mes
