-- Revenue and sales of every row of the eight gold tables.
SELECT * FROM ${sales_marts}
UNION ALL
SELECT 'mart_vendas_geografico', estado, total_vendas, qtd_vendas FROM ${geo_mart}
UNION ALL
SELECT * EXCLUDE (participacao_vendas) FROM ${dashboard_kpis}
