-- The twenty products with the highest revenue.
SELECT * FROM ${product_figures}
ORDER BY total_vendas DESC, produto
LIMIT 20
