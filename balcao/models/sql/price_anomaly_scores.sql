WITH ratios AS (
    SELECT id_produto, nome_concorrente, categoria, preco_suspeito,
        preco_concorrente::DOUBLE / preco_atual::DOUBLE AS razao,
        quantile_disc(razao, 0.5) OVER (PARTITION BY categoria) AS centro
    FROM silver_competitor_prices JOIN silver_products USING (id_produto)
), bands AS (
    SELECT *, quantile_disc(abs(razao - centro), 0.5) OVER (PARTITION BY categoria) AS dispersao
    FROM ratios
)
SELECT * EXCLUDE (preco_suspeito),
    if(dispersao < 1e-9, NULL, 0.6745 * (razao - centro) / dispersao) AS escore,
    (abs(escore) > 3.5) IS TRUE AS anomalo, preco_suspeito
FROM bands
