-- Headline figures and main category per seller.
WITH main AS (
    SELECT vendedor, categoria AS categoria_principal
    FROM produtos_clean
    WHERE categoria IS NOT NULL
    GROUP BY vendedor, categoria
    QUALIFY row_number() OVER (PARTITION BY vendedor ORDER BY count(*) DESC, categoria) = 1
)
SELECT vendedor, count(*) AS total_pedidos,
       coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
       sum(preco::DECIMAL(38, 6))::DOUBLE / count(preco) AS ticket_medio,
       sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) AS avaliacao_media,
       sum(frete::DECIMAL(38, 6))::DOUBLE / count(frete) AS frete_medio,
       count(DISTINCT produto) AS total_produtos, count(DISTINCT estado) AS total_estados,
       min(data_compra) AS periodo_inicio, max(data_compra) AS periodo_fim, categoria_principal
FROM produtos_clean LEFT JOIN main USING (vendedor)
WHERE vendedor IS NOT NULL
GROUP BY vendedor, categoria_principal
