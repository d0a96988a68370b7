SELECT *
FROM (
    SELECT id_venda, id_produto, data_venda, receita,
        s.produto_cadastrado AS cadastrado_original, s.venda_antes_do_cadastro AS antes_original,
        preco_atual IS NOT NULL AS produto_cadastrado,
        (data_venda < data_criacao) IS TRUE AS venda_antes_do_cadastro
    FROM silver_sales s LEFT JOIN merge_product_deliveries USING (id_produto)
)
WHERE cadastrado_original <> produto_cadastrado OR antes_original <> venda_antes_do_cadastro
