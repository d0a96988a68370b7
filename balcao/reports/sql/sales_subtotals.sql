SELECT grouping(canal_venda, regiao, categoria)::INT AS nivel, canal_venda, regiao, categoria,
    count(*) AS vendas, sum(quantidade)::BIGINT AS itens_vendidos,
    sum(receita)::DECIMAL(18, 2) AS receita, count(DISTINCT id_cliente) AS clientes
FROM gold_sales_wide
GROUP BY CUBE (canal_venda, regiao, categoria)
HAVING count(*) > 0
