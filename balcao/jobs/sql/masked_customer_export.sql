SELECT id_cliente, if(nome_cliente IS NULL, NULL, '***') AS nome_mascarado, estado, regiao,
    segmento_cliente, total_compras, receita, ranking_receita
FROM gold_customer_segments
