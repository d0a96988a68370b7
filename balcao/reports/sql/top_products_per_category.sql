SELECT categoria, ranking_na_categoria, id_produto, nome_produto, receita,
    receita / sum(receita) OVER (PARTITION BY categoria) AS participacao
FROM gold_product_sales
QUALIFY ranking_na_categoria <= 10
