-- Products by their place in cumulative revenue.
WITH running AS (
    SELECT produto, total_vendas, total_vendas::DECIMAL(30, 2) * 100 AS cents,
           row_number() OVER best_first AS posicao,
           sum(cents) OVER best_first AS so_far, sum(cents) OVER () AS overall
    FROM ${product_figures}
    WHERE total_vendas > 0
    WINDOW best_first AS (ORDER BY total_vendas DESC, produto)
)
SELECT produto, total_vendas, posicao,
       so_far::DOUBLE / overall::DOUBLE * 100 AS participacao_acumulada,
       CASE WHEN (so_far - cents) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - cents) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS classe
FROM running
