WITH layers(fonte, sales, revenue) AS (
    SELECT 'bronze_validas', count(*), sum(receita) FROM valid_sales WHERE ingerido_em IS NULL
    UNION ALL SELECT 'silver', count(*), sum(receita) FROM silver_sales
    UNION ALL SELECT 'so_cadastrados', count(*), sum(receita) FROM silver_sales WHERE produto_cadastrado
    UNION ALL SELECT 'vendas_temporais', sum(total_vendas), sum(receita) FROM gold_time_channel
    UNION ALL SELECT 'vendas_produtos', sum(total_vendas), sum(receita) FROM gold_product_sales
    UNION ALL SELECT 'clientes_segmentacao', sum(total_compras), sum(receita) FROM gold_customer_segments
    UNION ALL SELECT 'vendas_detalhadas', count(*), sum(receita) FROM gold_sales_wide
)
SELECT fonte, ifnull(sales, 0)::BIGINT AS vendas, ifnull(revenue, 0)::DECIMAL(18, 2) AS receita,
    vendas - silver_count AS diferenca_vendas,
    (receita - silver_revenue)::DECIMAL(18, 2) AS diferenca_receita,
    diferenca_vendas = 0 AND diferenca_receita = 0 AS confere
FROM (
    SELECT *, (SELECT count(*) FROM silver_sales) AS silver_count,
        (SELECT ifnull(sum(receita), 0) FROM silver_sales) AS silver_revenue
    FROM layers
)
