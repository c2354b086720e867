-- The one row of headline figures.
WITH sales AS (
    SELECT *, data_compra >= max(data_compra) OVER () - 30 AS recent FROM produtos_clean
)
SELECT coalesce(sum(preco::DECIMAL(38, 6))::DOUBLE, 0) AS total_vendas,
       count(*) AS total_pedidos,
       sum(preco::DECIMAL(38, 6))::DOUBLE / count(preco) AS ticket_medio,
       sum(avaliacao::DECIMAL(38, 6))::DOUBLE / count(avaliacao) AS avaliacao_media,
       sum(frete::DECIMAL(38, 6))::DOUBLE / count(frete) AS frete_medio,
       count(DISTINCT estado) AS total_estados,
       count(DISTINCT produto) AS total_produtos,
       count(DISTINCT categoria) AS total_categorias,
       count(DISTINCT vendedor) AS total_vendedores,
       min(data_compra) AS periodo_inicio,
       max(data_compra) AS periodo_fim,
       (coalesce(sum(if(recent, preco, 0)::DECIMAL(38, 6))::DOUBLE, 0)
           / nullif(sum(if(NOT recent, preco, 0)::DECIMAL(38, 6))::DOUBLE, 0) - 1) * 100
           AS crescimento_vendas_30d,
       (count(*) FILTER (recent) / nullif(count(*) FILTER (NOT recent), 0) - 1) * 100
           AS crescimento_pedidos_30d
FROM sales
HAVING count(*) > 0
