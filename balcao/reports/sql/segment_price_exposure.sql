SELECT segmento_cliente, ifnull(p.classificacao_preco, 'SEM_COMPARACAO') AS classificacao_preco,
    p.possui_preco_suspeito IS TRUE AS possui_preco_suspeito,
    count(*) AS vendas, sum(s.receita)::DECIMAL(18, 2) AS receita,
    count(DISTINCT id_cliente) AS clientes, count(DISTINCT id_produto) AS produtos,
    sum(if(
        preco_unitario > preco_medio_concorrentes, quantidade * (preco_unitario - preco_medio_concorrentes), 0
    ))::DECIMAL(18, 2) AS pago_acima_da_media
FROM gold_sales_wide s LEFT JOIN gold_price_position p USING (id_produto)
GROUP BY 1, 2, 3
