SELECT canal, sum(receita)::DECIMAL(18, 2) AS receita, count(*) AS vendas,
    ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio
FROM displayed_sales GROUP BY canal
