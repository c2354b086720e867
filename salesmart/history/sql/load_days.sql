-- The load days of bronze with their neighbours.
SELECT data_particao, row_number() OVER days AS day_number,
       lag(data_particao) OVER days AS previous_day, lead(data_particao) OVER days AS next_day
FROM (SELECT DISTINCT data_particao FROM raw_produtos)
WINDOW days AS (ORDER BY data_particao)
