-- Sales priced far from their product's median.
WITH usual AS (
    SELECT produto, list_sort(list(preco)) AS prices,
           (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS preco_mediano
    FROM produtos_clean
    WHERE preco > 0
    GROUP BY produto
    HAVING count(*) >= 5
)
SELECT bronze_id, produto, preco, preco_mediano, if(preco > preco_mediano, 'high', 'low') AS motivo
FROM produtos_clean JOIN usual USING (produto)
WHERE preco > 4 * preco_mediano OR preco < preco_mediano / 4
