SELECT *
FROM (VALUES
    (1, 'MAIS_CARO_QUE_TODOS', 'Mais caro que todos'),
    (2, 'ACIMA_DA_MEDIA', 'Acima da média'),
    (3, 'NA_MEDIA', 'Na média'),
    (4, 'ABAIXO_DA_MEDIA', 'Abaixo da média'),
    (5, 'MAIS_BARATO_QUE_TODOS', 'Mais barato que todos')
) labels(ordem, classificacao_preco, classificacao)
