SELECT regiao, segmento_cliente, count(*) AS clientes, sum(total_compras)::BIGINT AS vendas,
    sum(receita)::DECIMAL(18, 2) AS receita,
    ((sum(receita) * 1000)::BIGINT // nullif(vendas, 0) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    rank() OVER (PARTITION BY regiao ORDER BY -sum(receita), segmento_cliente)::INT AS posicao_na_regiao
FROM gold_customer_segments GROUP BY regiao, segmento_cliente
