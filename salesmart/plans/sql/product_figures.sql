-- Rounded revenue, priced sales and mean rating per product.
SELECT produto,
       round_even(coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) * 100, 0) / 100 AS total_vendas,
       count(preco) AS qtd_vendas,
       round_even(sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) * 100, 0) / 100
           AS avaliacao_media
FROM produtos_clean
WHERE produto IS NOT NULL
GROUP BY produto
