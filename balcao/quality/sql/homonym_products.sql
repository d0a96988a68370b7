SELECT id_produto, nome_produto, categoria, marca, count(*) OVER (PARTITION BY nome_produto) AS mesmo_nome
FROM silver_products
QUALIFY mesmo_nome > 1
