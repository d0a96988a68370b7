-- The highest quote of each product, named competitor and known instant.
SELECT * FROM flagged_quotes
WHERE nome_concorrente IS NOT NULL AND data_coleta IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_produto, nome_concorrente, data_coleta ORDER BY preco_concorrente DESC
) = 1
