SELECT id_produto, nome_produto, categoria, nosso_preco, preco_minimo_concorrentes, receita,
    count(*) AS precos, count(*) FILTER (preco_suspeito) AS precos_suspeitos,
    ifnull(string_agg(nome_concorrente, ', ' ORDER BY nome_concorrente) FILTER (preco_suspeito), '') AS concorrentes,
    max(data_coleta) FILTER (preco_suspeito) AS ultima_coleta
FROM gold_price_position JOIN silver_competitor_prices USING (id_produto)
WHERE possui_preco_suspeito
GROUP BY ALL
