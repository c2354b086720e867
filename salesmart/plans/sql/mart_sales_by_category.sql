-- Revenue, mean price, priced sales and mean rating per category.
SELECT categoria,
       round_even(coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) * 100, 0) / 100 AS total_vendas,
       round_even(sum(preco::DECIMAL(38, 6))::DOUBLE / count(preco) * 100, 0) / 100
           AS preco_medio,
       count(preco) AS qtd_vendas,
       round_even(sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) * 100, 0) / 100
           AS avaliacao_media
FROM produtos_clean
WHERE categoria IS NOT NULL
GROUP BY categoria
