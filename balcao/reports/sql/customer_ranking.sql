SELECT selecao, ranking_receita, id_cliente, nome_cliente, estado, nome_estado, regiao,
    segmento_cliente, total_compras, receita, ultima_compra
FROM selected_customers
WHERE selecao <> 'norte_nordeste' AND id_cliente IS NOT NULL
