-- The one cleaned row of each product in the export (null load time) and in each load.
SELECT id_produto, trim(p.nome_produto, ' ') AS nome_produto, categoria, marca, price AS preco_atual,
    CASE WHEN price > 1000 THEN 'PREMIUM' WHEN price > 500 THEN 'MEDIO' ELSE 'BASICO' END AS faixa_preco,
    data_criacao, ingerido_em
FROM judged_products p
WHERE len(broken) = 0
QUALIFY row_number() OVER (
    PARTITION BY id_produto, ingerido_em
    ORDER BY data_criacao DESC, price DESC, p.nome_produto DESC, categoria DESC, marca DESC
) = 1
