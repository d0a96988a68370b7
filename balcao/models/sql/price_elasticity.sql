SELECT categoria, count(*) AS vendas,
    if(max(x) - min(x) < 1e-9, NULL, regr_slope(y, x)) AS elasticidade,
    if(max(x) - min(x) < 1e-9, NULL, regr_intercept(y, x)) AS intercepto
FROM (
    SELECT categoria, ln(preco_unitario::DOUBLE / preco_atual::DOUBLE) AS x, ln(quantidade) AS y
    FROM silver_sales JOIN silver_products USING (id_produto)
)
GROUP BY categoria
