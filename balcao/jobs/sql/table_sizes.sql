-- The rows and revenue of the 15 tables of the daily job.
SELECT camada, tabela, linhas, receita::DECIMAL(18, 2) AS receita
FROM (
    SELECT 'bronze', 'vendas', count(*), NULL FROM vendas
    UNION ALL SELECT 'bronze', 'produtos', count(*), NULL FROM produtos
    UNION ALL SELECT 'bronze', 'clientes', count(*), NULL FROM clientes
    UNION ALL SELECT 'bronze', 'preco_competidores', count(*), NULL FROM preco_competidores
    UNION ALL SELECT 'bronze', 'estados', count(*), NULL FROM estados
    UNION ALL SELECT 'silver', 'vendas', count(*), sum(receita) FROM silver_sales
    UNION ALL SELECT 'silver', 'produtos', count(*), NULL FROM silver_products
    UNION ALL SELECT 'silver', 'clientes', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'preco_competidores', count(*), NULL FROM silver_competitor_prices
    UNION ALL SELECT 'gold', 'vendas_temporais', count(*), sum(receita) FROM gold_time_channel
    UNION ALL SELECT 'gold', 'vendas_produtos', count(*), sum(receita) FROM gold_product_sales
    UNION ALL SELECT 'gold', 'clientes_segmentacao', count(*), sum(receita) FROM gold_customer_segments
    UNION ALL SELECT 'gold', 'vendas_detalhadas', count(*), sum(receita) FROM gold_sales_wide
    UNION ALL SELECT 'gold', 'precos_competitividade', count(*), sum(receita) FROM gold_price_position
    UNION ALL SELECT 'gold', 'qualidade_dados', count(*), NULL FROM gold_quality_scoreboard
) sizes(camada, tabela, linhas, receita)
