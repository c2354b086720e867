-- The latest load day's sales, unless it has a malformed date.
SELECT * EXCLUDE (data_particao, refused)
FROM ${daily_sales}
WHERE NOT refused AND data_particao = (SELECT max(data_particao) FROM raw_produtos)
