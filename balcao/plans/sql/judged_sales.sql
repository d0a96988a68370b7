-- Every raw sale row, exported or delivered, with its price in cents and the fail rules it breaks.
SELECT *, list_sort(list_filter([
    if(id_venda IS NULL, 'id_venda_preenchido', NULL),
    if(data_venda IS NULL, 'data_venda_preenchida', NULL),
    if(id_cliente IS NULL, 'id_cliente_preenchido', NULL),
    if(id_produto IS NULL, 'id_produto_preenchido', NULL),
    if(quantidade IS NULL, 'quantidade_preenchida', NULL),
    if(preco_unitario IS NULL, 'preco_unitario_preenchido', NULL),
    if(quantidade > 0, NULL, 'quantidade_positiva'),
    if(price > 0, NULL, 'preco_unitario_positivo'),
    if(canal_venda IN ('ecommerce', 'loja_fisica'), NULL, 'canal_venda_valido')
], lambda name: name IS NOT NULL)) AS broken
FROM (
    SELECT *, try_cast(preco_unitario::VARCHAR AS DECIMAL(10, 2)) AS price
    FROM (SELECT * FROM vendas UNION ALL BY NAME SELECT * FROM vendas_lotes)
)
