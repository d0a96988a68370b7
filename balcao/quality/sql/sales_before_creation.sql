SELECT id_produto, nome_produto, data_criacao, min(data_venda) AS primeira_venda,
    count(*) FILTER (data_venda < data_criacao) AS vendas_antes,
    (sum(receita) FILTER (data_venda < data_criacao))::DECIMAL(18, 2) AS receita_antes,
    count(*) AS total_vendas
FROM silver_sales JOIN silver_products USING (id_produto)
GROUP BY 1, 2, 3
HAVING vendas_antes > 0
