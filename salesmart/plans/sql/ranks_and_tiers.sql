-- The rows of "revenues" with their mean rank and their third of the revenue range.
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY total_vendas DESC) AS place,
           min(total_vendas) OVER () AS lowest,
           (max(total_vendas) OVER () - min(total_vendas) OVER ()) / 3 AS step
    FROM revenues
)
SELECT * EXCLUDE (place, lowest, step),
       avg(place) OVER (PARTITION BY total_vendas) AS ranking_vendas,
       CASE WHEN step = 0 THEN 'Média'
            WHEN total_vendas <= lowest + step THEN 'Baixa'
            WHEN total_vendas <= lowest + 2 * step THEN 'Média'
            ELSE 'Alta' END AS categoria_performance
FROM placed
