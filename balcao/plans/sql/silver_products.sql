SELECT id_produto, nome_produto, categoria, marca, preco_atual, faixa_preco, data_criacao,
    cited IS NOT NULL AS marca_divergente_do_nome
FROM brand_citations
WHERE edition = 'exported'
