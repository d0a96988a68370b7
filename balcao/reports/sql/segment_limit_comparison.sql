SELECT if(c.receita >= 10000, 'VIP', if(c.receita >= 5000, 'TOP_TIER', 'REGULAR')) AS segmento_antigo,
    segmento_cliente AS segmento_atual, count(*) AS clientes, sum(receita)::DECIMAL(18, 2) AS receita,
    count(*) / sum(count(*)) OVER () AS fracao_clientes
FROM gold_customer_segments c GROUP BY 1, 2
