-- The sales marts of the newest load day whose chosen snapshot has no malformed date.
WITH raw_produtos AS ${chosen_records},
produtos_clean AS (
    SELECT * FROM ${daily_sales}
    WHERE NOT refused
    QUALIFY data_particao = max(data_particao) OVER ()
)
SELECT * FROM ${sales_marts}
