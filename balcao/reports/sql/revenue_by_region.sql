SELECT regiao,
    count(*) AS clientes, sum(total_compras)::BIGINT AS compras, sum(receita)::DECIMAL(18, 2) AS receita,
    ((sum(receita) * 1000)::BIGINT // nullif(compras, 0) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    rank() OVER (ORDER BY -sum(receita), regiao)::INT AS posicao
FROM gold_customer_segments GROUP BY regiao
