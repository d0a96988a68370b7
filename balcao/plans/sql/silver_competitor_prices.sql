SELECT * FROM flagged_quotes
QUALIFY row_number() OVER (
    PARTITION BY id_produto, nome_concorrente ORDER BY data_coleta DESC, preco_concorrente DESC
) = 1
