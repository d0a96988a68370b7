-- Each monitored product against all its quotes, and against the confirmed ones only.
WITH market AS (
    SELECT id_produto, confirmed_only, preco_atual AS own, count(*) AS quotes,
        ((sum(preco_concorrente) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(10, 2) AS mean,
        min(preco_concorrente) AS lowest, max(preco_concorrente) AS highest,
        count(DISTINCT nome_concorrente) AS competitors, bool_or(preco_suspeito) AS suspect,
        bool_and(preco_atual > preco_concorrente) AS dearest,
        bool_and(preco_atual < preco_concorrente) AS cheapest
    FROM (SELECT *, unnest([false, true]) AS confirmed_only FROM silver_competitor_prices)
        JOIN silver_products USING (id_produto)
    WHERE NOT (confirmed_only AND preco_suspeito)
    GROUP BY ALL
)
SELECT *,
    (((own - mean) * 100)::BIGINT * 100000 // (mean * 100)::BIGINT * 0.001)::DECIMAL(18, 2) AS over_mean,
    (((own - lowest) * 100)::BIGINT * 100000 // (lowest * 100)::BIGINT * 0.001)::DECIMAL(18, 2) AS over_lowest,
    if(dearest, 'MAIS_CARO_QUE_TODOS', if(cheapest, 'MAIS_BARATO_QUE_TODOS',
        ['ABAIXO_DA_MEDIA', 'NA_MEDIA', 'ACIMA_DA_MEDIA'][sign(own - mean) + 2])) AS class
FROM market
