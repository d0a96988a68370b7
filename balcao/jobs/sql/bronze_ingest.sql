WITH counted(tabela, linhas, colunas, filled) AS (
    SELECT 'vendas', count(*),
        'id_venda,data_venda,id_cliente,id_produto,canal_venda,quantidade,preco_unitario',
        sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)]))
    FROM vendas
    UNION ALL
    SELECT 'produtos', count(*), 'id_produto,nome_produto,categoria,marca,preco_atual,data_criacao',
        sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)]))
    FROM produtos
    UNION ALL
    SELECT 'clientes', count(*), 'id_cliente,nome_cliente,estado,pais,data_cadastro',
        sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)]))
    FROM clientes
    UNION ALL
    SELECT 'preco_competidores', count(*), 'id_produto,nome_concorrente,preco_concorrente,data_coleta',
        sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)]))
    FROM preco_competidores
    UNION ALL
    SELECT 'estados', count(*), 'id,sigla,nome,regiao_id,regiao_sigla,regiao_nome',
        sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)]))
    FROM flat_states
)
SELECT tabela, linhas, colunas, (linhas * len(string_split(colunas, ',')) - filled)::BIGINT AS celulas_nulas
FROM counted
