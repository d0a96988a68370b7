WITH buyers AS (
    SELECT data, dia_semana, dia_semana_num, hora, canal_venda, id_cliente,
        count(*) AS sales, sum(quantidade) AS units, sum(receita) AS spent
    FROM silver_sales GROUP BY ALL
)
SELECT * EXCLUDE (id_cliente, sales, units, spent), sum(sales)::BIGINT AS total_vendas,
    sum(units)::BIGINT AS itens_vendidos, sum(spent)::DECIMAL(18, 2) AS receita,
    count(*) AS clientes_unicos
FROM buyers GROUP BY ALL
