-- The checks that the data makes fail, with their problems. The others pass on correct tables.
SELECT teste, problemas::BIGINT AS problemas
FROM (
    SELECT 1, ([min(data), max(data)] IS DISTINCT FROM [DATE '2025-12-13', DATE '2026-01-11'])::INT
    FROM silver_sales
    UNION ALL
    SELECT 7, (100 * count(*) FILTER (NOT produto_cadastrado) >= count(*))::INT FROM silver_sales
    UNION ALL
    SELECT 8, sign(count(*)) FROM silver_sales ANTI JOIN silver_customers USING (id_cliente)
    UNION ALL
    SELECT 17, count(*) FROM silver_sales ANTI JOIN silver_customers USING (id_cliente)
    UNION ALL
    SELECT 19, (10 * count(*) FILTER (marca_divergente_do_nome) >= count(*))::INT FROM silver_products
) measured(teste, problemas)
WHERE problemas > 0
