SELECT id_produto, p.nome_produto, p.categoria, p.marca, own AS nosso_preco,
    mean AS preco_medio_concorrentes, lowest AS preco_minimo_concorrentes,
    highest AS preco_maximo_concorrentes, competitors AS total_concorrentes,
    over_mean AS diferenca_pct_vs_media, over_lowest AS diferenca_pct_vs_minimo,
    class AS classificacao_preco, suspect AS possui_preco_suspeito,
    ifnull(receita, 0)::DECIMAL(18, 2) AS receita, ifnull(itens_vendidos, 0) AS itens_vendidos
FROM market_views JOIN silver_products p USING (id_produto) LEFT JOIN gold_product_sales USING (id_produto)
WHERE NOT confirmed_only
