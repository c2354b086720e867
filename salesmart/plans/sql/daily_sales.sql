-- Each load day's first row per sale key, and whether that day has a malformed date.
SELECT * EXCLUDE (malformed, is_object),
       bool_or(malformed) OVER (PARTITION BY data_particao) AS refused
FROM ${cleaned_records}
QUALIFY NOT malformed AND bronze_id = min(bronze_id) OVER (
    PARTITION BY data_particao, malformed, produto, data_compra, vendedor)
