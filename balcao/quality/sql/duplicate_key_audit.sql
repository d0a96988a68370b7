WITH keys(tabela, id, copies, versions) AS (
    SELECT 'vendas', id_venda, count(*), count(DISTINCT t) FROM vendas t GROUP BY id_venda
    UNION ALL SELECT 'produtos', id_produto, count(*), count(DISTINCT t) FROM produtos t GROUP BY id_produto
    UNION ALL SELECT 'clientes', id_cliente, count(*), count(DISTINCT t) FROM clientes t GROUP BY id_cliente
    UNION ALL SELECT 'preco_competidores', id_produto, count(*), count(DISTINCT t)
        FROM preco_competidores t GROUP BY id_produto, nome_concorrente
    UNION ALL SELECT unnest(['vendas', 'produtos', 'clientes', 'preco_competidores']), NULL, 0, 0
)
SELECT tabela, sum(copies)::BIGINT AS linhas, (sum(copies) FILTER (id IS NULL))::BIGINT AS sem_chave,
    count(id) AS chaves, count(id) FILTER (copies > 1) AS chaves_repetidas,
    count(id) FILTER (versions > 1) AS chaves_em_conflito, linhas - sem_chave - chaves AS linhas_excedentes
FROM keys GROUP BY tabela
