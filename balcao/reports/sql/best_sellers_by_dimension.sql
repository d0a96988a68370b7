SELECT dimensao, rank() OVER (PARTITION BY dimensao ORDER BY -sum(receita), valor)::INT AS posicao,
    valor, sum(receita)::DECIMAL(18, 2) AS receita, count(*) AS vendas,
    ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    count(DISTINCT id_cliente) AS clientes
FROM gold_sales_wide UNPIVOT (
    valor FOR dimensao IN (canal_venda, categoria, marca, faixa_preco, estado, regiao, segmento_cliente)
)
GROUP BY dimensao, valor
QUALIFY posicao <= 10
