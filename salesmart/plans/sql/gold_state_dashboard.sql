-- Performance, map position and share per state.
SELECT estado, sales.total_vendas, sales.qtd_vendas, regiao, latitude, longitude, ranking_vendas,
       categoria_performance, participacao_vendas
FROM ${mart_sales_by_state} AS sales
LEFT JOIN ${geo_mart} USING (estado)
LEFT JOIN ${kpi_top_states} USING (estado)
