-- All categories by descending revenue, with their shares.
SELECT categoria, total_vendas, qtd_vendas AS qtd_pedidos, preco_medio AS ticket_medio,
       avaliacao_media,
       round_even(total_vendas / nullif(sum(total_vendas::DECIMAL(38, 6)) OVER (), 0)::DOUBLE
           * 100 * 100, 0) / 100 AS participacao_vendas
FROM ${mart_sales_by_category}
ORDER BY total_vendas DESC, categoria
