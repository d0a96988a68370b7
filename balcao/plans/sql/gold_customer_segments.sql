WITH totals AS (
    SELECT id_cliente, nome_cliente, estado, nome_estado, regiao, count(id_venda) AS total_compras,
        ifnull(sum(s.receita), 0)::DECIMAL(18, 2) AS receita,
        ((sum(s.receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio,
        min(data_venda) AS primeira_compra, max(data_venda) AS ultima_compra
    FROM silver_customers LEFT JOIN silver_sales s USING (id_cliente)
    GROUP BY ALL
)
SELECT *, if(receita >= 22000, 'VIP', if(receita >= 17000, 'TOP_TIER', 'REGULAR')) AS segmento_cliente,
    rank() OVER (ORDER BY -receita, id_cliente)::INT AS ranking_receita
FROM totals
