-- The rows of the four sales marts with all their measures.
SELECT 'mart_vendas_categoria' AS tabela, * RENAME (categoria AS chave)
FROM ${mart_sales_by_category}
UNION ALL BY NAME
SELECT 'mart_performance_estado' AS tabela, * RENAME (estado AS chave) FROM ${mart_sales_by_state}
UNION ALL BY NAME
SELECT 'mart_vendas_temporal' AS tabela, * RENAME (ano_mes AS chave) FROM ${mart_sales_by_month}
UNION ALL BY NAME
SELECT 'mart_top_produtos' AS tabela, * RENAME (produto AS chave) FROM ${mart_top_products}
