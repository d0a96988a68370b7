-- Every clean sale with its product's attributes, or the labels that stand in for them.
SELECT s.*, ifnull(nome_produto, 'Produto não cadastrado') AS nome_produto,
    ifnull(COLUMNS('^(categoria|marca|faixa_preco)$'), 'Não cadastrado')
FROM silver_sales s LEFT JOIN silver_products USING (id_produto)
