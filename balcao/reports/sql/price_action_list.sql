SELECT rank() OVER (ORDER BY -receita, nome_produto NULLS FIRST, id_produto)::INT AS posicao,
    id_produto, nome_produto, categoria, receita, nosso_preco, preco_medio_concorrentes,
    preco_minimo_concorrentes, dif_vs_media, dif_vs_minimo, preco_a_confirmar
FROM pricing_dataset
WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS'
