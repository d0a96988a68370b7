SELECT segmento_cliente, canal, count(*) AS vendas, sum(receita)::DECIMAL(18, 2) AS receita,
    ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    count(DISTINCT id_cliente) AS clientes,
    rank() OVER (PARTITION BY segmento_cliente ORDER BY -sum(receita), canal) = 1 AS preferido
FROM displayed_sales JOIN (SELECT id_cliente, segmento_cliente FROM gold_customer_segments) USING (id_cliente)
GROUP BY segmento_cliente, canal
