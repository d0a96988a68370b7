SELECT regiao, categoria, count(*) AS vendas, sum(receita)::DECIMAL(18, 2) AS receita,
    ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    count(DISTINCT id_cliente) AS clientes
FROM gold_sales_wide GROUP BY 1, 2
