WITH orphans(relacao, id_ausente, exported, receita) AS (
    SELECT 'venda_produto', id_produto, id_produto IN (SELECT id_produto FROM produtos), receita
    FROM silver_sales WHERE NOT produto_cadastrado
    UNION ALL
    SELECT 'venda_cliente', id_cliente, id_cliente IN (SELECT id_cliente FROM clientes), receita
    FROM silver_sales ANTI JOIN silver_customers USING (id_cliente)
    UNION ALL
    SELECT 'preco_produto', id_produto, id_produto IN (SELECT id_produto FROM produtos), NULL
    FROM silver_competitor_prices ANTI JOIN silver_products USING (id_produto)
)
SELECT relacao, id_ausente, if(exported, 'REJEITADO', 'AUSENTE') AS motivo, count(*) AS linhas,
    sum(receita)::DECIMAL(18, 2) AS receita
FROM orphans GROUP BY 1, 2, 3
