-- The size of all ten tables after an uninterrupted run.
WITH raw_produtos AS ${chosen_records},
produtos_clean AS ${silver_basic},
gold(tabela) AS (
    VALUES ('mart_vendas_categoria'), ('mart_performance_estado'), ('mart_vendas_temporal'),
           ('mart_top_produtos'), ('mart_vendas_geografico'), ('kpis_dashboard'),
           ('kpis_top_estados'), ('kpis_categorias')
),
sizes AS (
    SELECT 'bronze' AS camada, 'raw_produtos' AS tabela, count(*) AS linhas,
           NULL::DOUBLE AS total_vendas
    FROM raw_produtos
    WHERE data_particao = (SELECT max(data_particao) FROM raw_produtos)
    UNION ALL
    SELECT 'silver', 'produtos_clean', count(*), coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0)
    FROM produtos_clean
    UNION ALL
    SELECT 'gold', tabela, count(chave), coalesce(sum(total_vendas::DECIMAL(38, 6))::DOUBLE, 0)
    FROM gold LEFT JOIN ${gold_rows} USING (tabela)
    GROUP BY tabela
)
SELECT * FROM sizes WHERE EXISTS (FROM produtos_clean)
