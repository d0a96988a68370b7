SELECT id_produto, nome_produto, categoria, marca, classificacao_preco, classificacao,
    possui_preco_suspeito,
    if(possui_preco_suspeito, 'A confirmar (preço suspeito)', 'Confirmado') AS situacao_preco,
    if(possui_preco_suspeito, 'Sim', 'Não') AS preco_a_confirmar,
    nosso_preco, preco_medio_concorrentes, preco_minimo_concorrentes, total_concorrentes,
    (diferenca_pct_vs_media * 0.01)::DECIMAL(20, 4) AS dif_vs_media,
    (diferenca_pct_vs_minimo * 0.01)::DECIMAL(20, 4) AS dif_vs_minimo,
    receita, itens_vendidos,
    if(ordem = 1 AND NOT possui_preco_suspeito, id_produto, NULL) AS id_mais_caro_confirmado,
    if(ordem = 1 AND NOT possui_preco_suspeito, receita, NULL) AS receita_mais_caro_confirmado,
    if(possui_preco_suspeito, id_produto, NULL) AS id_suspeito
FROM gold_price_position JOIN price_class_labels USING (classificacao_preco)
