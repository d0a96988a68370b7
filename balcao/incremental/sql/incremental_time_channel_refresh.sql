SELECT data, dia_semana, dia_semana_num, hora, canal_venda, count(*) AS total_vendas,
    sum(quantidade)::BIGINT AS itens_vendidos, sum(receita)::DECIMAL(18, 2) AS receita,
    count(DISTINCT id_cliente) AS clientes_unicos
FROM latest_sales GROUP BY 1, 2, 3, 4, 5
