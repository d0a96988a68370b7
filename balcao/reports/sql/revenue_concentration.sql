SELECT id_cliente, ranking_receita, segmento_cliente, receita,
    sum(receita) OVER (ORDER BY ranking_receita)::DECIMAL(18, 2) AS receita_acumulada,
    receita_acumulada / nullif(sum(receita) OVER (), 0) AS fracao_acumulada
FROM gold_customer_segments
