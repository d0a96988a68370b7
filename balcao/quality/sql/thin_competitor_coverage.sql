SELECT id_produto, count(preco_atual) > 0 AS produto_cadastrado, count(preco_concorrente) > 0 AS monitorado,
    count(DISTINCT nome_concorrente) AS total_concorrentes,
    ifnull(string_agg(nome_concorrente, ', ' ORDER BY nome_concorrente), '') AS concorrentes
FROM silver_products FULL JOIN silver_competitor_prices USING (id_produto)
GROUP BY 1
HAVING total_concorrentes < 4
