-- Silver as it was, and the sales marts rebuilt from it.
SELECT 'produtos_clean' AS tabela, 0::BIGINT AS linhas_escritas, count(*) AS linhas,
       coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas
FROM produtos_clean
UNION ALL
SELECT tabela, count(chave), count(chave), coalesce(sum(total_vendas::DECIMAL(38, 6))::DOUBLE, 0)
FROM (VALUES ('mart_vendas_categoria'), ('mart_performance_estado'), ('mart_vendas_temporal'),
             ('mart_top_produtos')) AS marts(tabela)
LEFT JOIN ${sales_marts} USING (tabela)
WHERE EXISTS (FROM produtos_clean)
GROUP BY tabela
