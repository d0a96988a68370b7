SELECT data, canal, sum(receita)::DECIMAL(18, 2) AS receita FROM displayed_sales GROUP BY data, canal
