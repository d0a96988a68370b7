SELECT segmento_cliente, list_position(['VIP', 'TOP_TIER', 'REGULAR'], segmento_cliente)::INT AS ordem,
    count(*) AS clientes, sum(total_compras)::BIGINT AS compras, sum(receita)::DECIMAL(18, 2) AS receita,
    ((sum(receita) * 1000)::BIGINT // nullif(compras, 0) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
    (((sum(receita) * 1000000)::HUGEINT // nullif(sum(sum(receita)) OVER () * 100, 0)::HUGEINT)::INT
        * 0.01)::DECIMAL(4, 1) AS participacao_pct
FROM gold_customer_segments GROUP BY segmento_cliente
