SELECT s.* EXCLUDE (ingerido_em, best_of_load),
    p.id_produto IS NOT NULL AS produto_cadastrado,
    (data_venda < data_criacao) IS TRUE AS venda_antes_do_cadastro
FROM valid_sales s LEFT JOIN silver_products p ON s.id_produto = p.id_produto
WHERE ingerido_em IS NULL AND best_of_load
