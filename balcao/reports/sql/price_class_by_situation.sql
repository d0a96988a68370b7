SELECT classificacao, situacao_preco, ordem, count(*) AS produtos
FROM pricing_dataset JOIN price_class_labels USING (classificacao)
GROUP BY ALL
