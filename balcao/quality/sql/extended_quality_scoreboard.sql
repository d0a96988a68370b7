SELECT * FROM gold_quality_scoreboard
UNION ALL
SELECT 'Venda para cliente não cadastrado', 'silver.vendas', 'ALERTA', count(*),
    sum(receita)::DECIMAL(18, 2)
FROM silver_sales ANTI JOIN silver_customers USING (id_cliente)
UNION ALL
SELECT 'Preço de concorrente para produto não cadastrado', 'silver.preco_competidores',
    'INFORMATIVO', count(*), NULL
FROM silver_competitor_prices ANTI JOIN silver_products USING (id_produto)
