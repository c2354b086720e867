-- Each sale as of the latest load day that holds it.
SELECT * EXCLUDE (refused) FROM ${daily_sales}
QUALIFY data_particao = max(data_particao) OVER (PARTITION BY produto, data_compra, vendedor)
