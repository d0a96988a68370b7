WITH problems(problem, regra, tabela, severidade) AS (VALUES
    (1, 'Venda de produto não cadastrado', 'silver.vendas', 'ALERTA'),
    (2, 'Venda anterior à criação do produto', 'silver.vendas', 'ALERTA'),
    (3, 'Preço de concorrente abaixo de 60% do nosso', 'silver.preco_competidores', 'ALERTA'),
    (4, 'Produto monitorado em menos de 4 concorrentes', 'silver.preco_competidores', 'INFORMATIVO'),
    (5, 'Marca do produto diferente da marca citada no nome', 'silver.produtos', 'ALERTA'),
    (6, 'Produto com nome igual ao de outro produto', 'silver.produtos', 'INFORMATIVO'),
    (7, 'Nome de cliente com pronome de tratamento', 'silver.clientes', 'CORRIGIDO')
), cases(problem, receita) AS (
    SELECT 1, receita FROM silver_sales WHERE NOT produto_cadastrado
    UNION ALL SELECT 2, receita FROM silver_sales WHERE venda_antes_do_cadastro
    UNION ALL SELECT 3, NULL FROM silver_competitor_prices WHERE preco_suspeito
    UNION ALL SELECT 4, NULL FROM thin_competitor_coverage WHERE monitorado
    UNION ALL SELECT 5, NULL FROM silver_products WHERE marca_divergente_do_nome
    UNION ALL SELECT 6, NULL FROM homonym_products
    UNION ALL SELECT 7, NULL FROM silver_customers
        WHERE regexp_matches(nome_original, '^[[:space:]]*(Sr|Sra|Srta|Dr|Dra)\.')
)
SELECT regra, tabela, severidade, count(cases.problem) AS linhas_afetadas,
    sum(receita)::DECIMAL(18, 2) AS receita_afetada
FROM problems LEFT JOIN cases ON problems.problem = cases.problem
GROUP BY ALL
