SELECT selecao, sum(receita)::DECIMAL(18, 2) AS receita, count(id_venda) AS vendas,
    ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    sum(quantidade)::BIGINT AS itens_vendidos,
    ((sum(receita) * 1000)::BIGINT // nullif(count(DISTINCT data), 0) * 0.001)::DECIMAL(18, 2) AS receita_media_dia
FROM selected_sales GROUP BY selecao
