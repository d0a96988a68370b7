SELECT categoria, sum(receita)::DECIMAL(18, 2) AS receita,
    rank() OVER (ORDER BY -sum(receita), categoria)::INT AS posicao
FROM labelled_sales GROUP BY categoria
