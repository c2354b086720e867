-- Rounded revenue, priced sales and means per state.
SELECT estado,
       round_even(coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) * 100, 0) / 100 AS total_vendas,
       count(preco) AS qtd_vendas,
       round_even(sum(preco::DECIMAL(38, 6))::DOUBLE / count(preco) * 100, 0) / 100
           AS ticket_medio,
       round_even(sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) * 100, 0) / 100
           AS avaliacao_media,
       round_even(sum(frete::DECIMAL(38, 6))::DOUBLE / count(frete) * 100, 0) / 100
           AS frete_medio
FROM produtos_clean
WHERE estado IS NOT NULL
GROUP BY estado
