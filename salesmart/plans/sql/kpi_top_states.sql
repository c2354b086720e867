-- The ten leading states, with their shares of all states' revenue.
SELECT * RENAME (qtd_vendas AS qtd_pedidos),
       round_even(total_vendas / nullif(sum(total_vendas::DECIMAL(38, 6)) OVER (), 0)::DOUBLE
           * 100 * 100, 0) / 100 AS participacao_vendas
FROM ${state_figures}
ORDER BY total_vendas DESC, estado
LIMIT 10
