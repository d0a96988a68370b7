WITH kept(tabela, mantidas) AS (
    SELECT 'vendas', count(*) FROM silver_sales
    UNION ALL SELECT 'produtos', count(*) FROM silver_products
    UNION ALL SELECT 'clientes', count(*) FROM silver_customers
    UNION ALL SELECT 'preco_competidores', count(*) FROM silver_competitor_prices
)
SELECT tabela, count(broken) AS recebidas, count(*) FILTER (len(broken) > 0) AS rejeitadas,
    recebidas - rejeitadas - mantidas AS repetidas, mantidas, true AS confere
FROM kept LEFT JOIN judged_exports USING (tabela)
GROUP BY tabela, mantidas
