WITH rules AS (
    SELECT tabela, unnest(names) AS regra
    FROM (VALUES
        ('vendas', [
            'id_venda_preenchido', 'data_venda_preenchida', 'id_cliente_preenchido',
            'id_produto_preenchido', 'quantidade_preenchida', 'preco_unitario_preenchido',
            'quantidade_positiva', 'preco_unitario_positivo', 'canal_venda_valido'
        ]),
        ('produtos', ['id_produto_preenchido', 'preco_atual_positivo']),
        ('clientes', ['id_cliente_preenchido', 'regiao_preenchida']),
        ('preco_competidores', ['id_produto_preenchido', 'preco_concorrente_positivo'])
    ) declared(tabela, names)
)
SELECT tabela, regra, 'fail' AS acao, count(broken) AS avaliadas,
    count(*) FILTER (list_contains(broken, regra)) AS falhas
FROM rules LEFT JOIN judged_exports USING (tabela) GROUP BY ALL
UNION ALL
SELECT 'vendas', 'produto_cadastrado', 'warn', count(*), count(*) FILTER (NOT produto_cadastrado)
FROM silver_sales
UNION ALL
SELECT 'vendas', 'venda_depois_do_cadastro', 'warn', count(*), count(*) FILTER (venda_antes_do_cadastro)
FROM silver_sales
UNION ALL
SELECT 'produtos', 'marca_consistente_com_nome', 'warn', count(*), count(*) FILTER (marca_divergente_do_nome)
FROM silver_products
UNION ALL
SELECT 'preco_competidores', 'preco_plausivel', 'warn', count(*), count(*) FILTER (preco_suspeito)
FROM silver_competitor_prices
