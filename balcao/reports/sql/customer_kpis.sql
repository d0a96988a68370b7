SELECT selecao, count(id_cliente) AS clientes, count(*) FILTER (segmento_cliente = 'VIP') AS clientes_vip,
    ifnull(sum(receita), 0)::DECIMAL(18, 2) AS receita,
    sum(if(segmento_cliente = 'VIP', receita, 0)) / nullif(sum(receita), 0) AS pct_receita_vip,
    ((sum(receita) * 1000)::BIGINT // nullif(sum(total_compras), 0)::BIGINT * 0.001)::DECIMAL(18, 2) AS ticket_medio
FROM selected_customers GROUP BY selecao
