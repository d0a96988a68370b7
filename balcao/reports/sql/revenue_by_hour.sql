SELECT hora, sum(receita)::DECIMAL(18, 2) AS receita, count(*) AS vendas,
    ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    rank() OVER (ORDER BY -sum(receita), hora)::INT AS posicao
FROM silver_sales GROUP BY hora
