SELECT id_produto, classificacao_preco, ifnull(quotes, 0) AS precos_confirmados,
    mean AS preco_medio_confirmado, over_mean AS diferenca_pct_confirmada,
    class AS classificacao_confirmada, class IS DISTINCT FROM classificacao_preco AS mudou
FROM gold_price_position LEFT JOIN (SELECT * FROM market_views WHERE confirmed_only) USING (id_produto)
