SELECT id_produto, ranking_receita, s.nome_produto, s.receita, nosso_preco, preco_medio_concorrentes,
    diferenca_pct_vs_media, possui_preco_suspeito
FROM gold_product_sales s JOIN gold_price_position USING (id_produto)
WHERE ranking_receita <= 10 AND diferenca_pct_vs_media > 0
