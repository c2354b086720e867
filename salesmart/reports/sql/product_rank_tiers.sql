-- Rank, tier and share of every product.
WITH revenues AS (SELECT produto, total_vendas FROM ${product_figures})
SELECT *,
       total_vendas / nullif(sum(total_vendas::DECIMAL(38, 6)) OVER (), 0)::DOUBLE * 100
           AS participacao_vendas
FROM ${ranks_and_tiers}
