-- Every raw competitor price with its value in cents and the fail rules it breaks.
SELECT *, list_filter([
    if(id_produto IS NULL, 'id_produto_preenchido', NULL),
    if(price > 0, NULL, 'preco_concorrente_positivo')
], lambda name: name IS NOT NULL) AS broken
FROM (SELECT *, try_cast(preco_concorrente::VARCHAR AS DECIMAL(10, 2)) AS price FROM preco_competidores)
