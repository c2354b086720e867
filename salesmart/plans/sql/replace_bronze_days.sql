-- Bronze after the landed days have replaced their own.
WITH loaded AS ${chosen_records},
stored AS (
    SELECT data_particao, true AS recarregado, data FROM loaded
    UNION ALL
    SELECT data_particao, false, data FROM raw_produtos ANTI JOIN loaded USING (data_particao)
),
named AS (
    SELECT *, (SELECT arg_max(value, id) FROM json_each(data) WHERE key = 'Produto') AS name
    FROM stored
)
SELECT data_particao, recarregado, count(*) AS linhas,
       count(DISTINCT name ->> '$') FILTER (json_type(name) = 'VARCHAR') AS produtos_distintos
FROM named
GROUP BY ALL
