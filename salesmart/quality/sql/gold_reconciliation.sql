-- How much of silver each gold table covers.
WITH gold(tabela) AS (
    VALUES ('mart_vendas_categoria'), ('mart_performance_estado'), ('mart_vendas_temporal'),
           ('mart_top_produtos'), ('mart_vendas_geografico'), ('kpis_dashboard'),
           ('kpis_top_estados'), ('kpis_categorias')
),
covered AS (
    SELECT tabela, count(chave) AS linhas,
           coalesce(sum(total_vendas::DECIMAL(38, 6)), 0) AS revenue,
           coalesce(sum(quantidade), 0)::BIGINT AS quantidade,
           (SELECT coalesce(sum(preco::DECIMAL(38, 6)), 0) FROM produtos_clean) AS silver_revenue
    FROM gold LEFT JOIN ${gold_rows} USING (tabela)
    GROUP BY tabela
)
SELECT tabela, linhas, round_even(revenue::DOUBLE * 100, 0) / 100 AS total_vendas, quantidade,
       round_even((silver_revenue - revenue)::DOUBLE * 100, 0) / 100 AS vendas_fora,
       (SELECT count(*) FROM produtos_clean) - quantidade AS quantidade_fora
FROM covered
WHERE EXISTS (FROM produtos_clean)
