SELECT selecao, rank() OVER (PARTITION BY selecao ORDER BY -sum(receita), id_produto)::INT AS posicao,
    id_produto, nome_produto, categoria, count(*) AS vendas, sum(quantidade)::BIGINT AS itens_vendidos,
    sum(receita)::DECIMAL(18, 2) AS receita,
    ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio
FROM selected_sales
WHERE id_venda IS NOT NULL
GROUP BY selecao, id_produto, nome_produto, categoria
QUALIFY posicao <= 10
