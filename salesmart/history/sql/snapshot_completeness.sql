-- For each load day, the sales of the last complete snapshot that it should repeat and does not.
WITH RECURSIVE days AS MATERIALIZED ${load_days},
sales AS MATERIALIZED (
    SELECT *, quantile_disc(data_compra, 0.01) OVER (PARTITION BY data_particao) AS window_start
    FROM ${daily_sales}
),
comparisons AS MATERIALIZED (
    SELECT days.data_particao, earlier.data_particao AS baseline, count(*) AS esperadas,
           count(*) - count(later.bronze_id) AS faltantes
    FROM days
    JOIN sales AS earlier ON earlier.data_particao < days.data_particao
    LEFT JOIN sales AS later
      ON later.data_particao = days.data_particao AND later.data_compra = earlier.data_compra
     AND later.produto IS NOT DISTINCT FROM earlier.produto
     AND later.vendedor IS NOT DISTINCT FROM earlier.vendedor
    WHERE earlier.data_compra - earlier.window_start >= days.data_particao - earlier.data_particao
    GROUP BY days.data_particao, earlier.data_particao
),
verdicts(data_particao, comparado_com, esperadas, faltantes, next_baseline) AS (
    SELECT data_particao, NULL::DATE, 0::BIGINT, 0::BIGINT, data_particao
    FROM days WHERE day_number = 1
    UNION ALL
    SELECT days.data_particao, next_baseline,
           coalesce(own.esperadas, 0), coalesce(own.faltantes, 0),
           if(10 * own.faltantes > own.esperadas, next_baseline, days.data_particao)
    FROM verdicts
    JOIN days ON days.previous_day = verdicts.data_particao
    LEFT JOIN comparisons AS own
      ON own.data_particao = days.data_particao AND own.baseline = next_baseline
)
SELECT data_particao, comparado_com, esperadas, faltantes,
       faltantes / nullif(esperadas, 0) * 100 AS percentual_faltante,
       next_baseline != data_particao AS incompleto
FROM verdicts
