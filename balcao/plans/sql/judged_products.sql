-- Every raw product row, exported or delivered, with its price in cents and the rules it breaks.
SELECT *, list_filter([
    if(id_produto IS NULL, 'id_produto_preenchido', NULL),
    if(price > 0, NULL, 'preco_atual_positivo')
], lambda name: name IS NOT NULL) AS broken
FROM (
    SELECT *, try_cast(preco_atual::VARCHAR AS DECIMAL(10, 2)) AS price
    FROM (SELECT * FROM produtos UNION ALL BY NAME SELECT * FROM produtos_lotes)
)
