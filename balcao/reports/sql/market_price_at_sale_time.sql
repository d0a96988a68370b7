WITH in_force AS (
    SELECT id_venda, preco_concorrente AS price, preco_suspeito
    FROM silver_sales s JOIN quotes_by_instant q
        ON s.id_produto = q.id_produto AND data_coleta <= data_venda
    QUALIFY data_coleta = max(data_coleta) OVER (PARTITION BY id_venda, nome_concorrente)
), market AS (
    SELECT id_venda, count(*) AS quotes, min(price) AS lowest, max(price) AS highest,
        ((sum(price) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(10, 2) AS mean,
        bool_or(preco_suspeito) AS suspect
    FROM in_force GROUP BY ALL
)
SELECT id_venda, id_produto, data_venda, preco_unitario, ifnull(quotes, 0) AS total_concorrentes,
    mean AS preco_medio_concorrentes, lowest AS preco_minimo_concorrentes,
    highest AS preco_maximo_concorrentes,
    (((preco_unitario - mean) * 100)::BIGINT * 100000 // (mean * 100)::BIGINT * 0.001)::DECIMAL(18, 2)
        AS diferenca_pct_vs_media,
    CASE
        WHEN preco_unitario > highest THEN 'MAIS_CARO_QUE_TODOS'
        WHEN preco_unitario < lowest THEN 'MAIS_BARATO_QUE_TODOS'
        ELSE ['ABAIXO_DA_MEDIA', 'NA_MEDIA', 'ACIMA_DA_MEDIA'][sign(preco_unitario - mean) + 2]
    END AS classificacao_preco,
    suspect IS TRUE AS possui_preco_suspeito
FROM silver_sales LEFT JOIN market USING (id_venda)
