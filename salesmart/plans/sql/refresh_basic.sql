-- The sales marts after a run for the newest load day that has an accepted snapshot.
WITH raw_produtos AS ${chosen_records},
produtos_clean AS ${silver_basic}
SELECT tabela, chave, total_vendas, qtd_vendas, avaliacao_media, preco_medio, frete_medio
FROM ${sales_mart_rows}
