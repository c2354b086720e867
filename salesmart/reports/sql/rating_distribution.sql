-- Ratings per product and number of stars.
SELECT produto,
       count(*) FILTER (avaliacao = 1) AS nota_1, count(*) FILTER (avaliacao = 2) AS nota_2,
       count(*) FILTER (avaliacao = 3) AS nota_3, count(*) FILTER (avaliacao = 4) AS nota_4,
       count(*) FILTER (avaliacao = 5) AS nota_5,
       count(*) FILTER (avaliacao NOT IN (1, 2, 3, 4, 5)) AS outras,
       count(*) - count(avaliacao) AS sem_nota,
       sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) AS avaliacao_media
FROM produtos_clean
WHERE produto IS NOT NULL
GROUP BY produto
