SELECT id_produto, unnest(cited) AS marca_citada, nome_produto, marca
FROM brand_citations
WHERE edition = 'exported'
