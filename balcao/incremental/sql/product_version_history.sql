WITH changed AS (
    SELECT *, (nome_produto, categoria, marca, preco_atual, data_criacao) AS state
    FROM product_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_produto ORDER BY ingerido_em NULLS FIRST)
)
SELECT id_produto, row_number() OVER in_time::INT AS versao,
    nome_produto, categoria, marca, preco_atual, data_criacao,
    ingerido_em AS valido_de, lead(ingerido_em) OVER in_time AS valido_ate
FROM changed
WINDOW in_time AS (PARTITION BY id_produto ORDER BY ingerido_em NULLS FIRST)
