WITH loads AS (
    SELECT ingerido_em, (
        SELECT max(data_venda) FROM valid_sales s WHERE s.ingerido_em IS NULL OR s.ingerido_em < l.ingerido_em
    ) AS marca_anterior
    FROM (SELECT DISTINCT ingerido_em FROM vendas_lotes) l
)
SELECT ingerido_em, count(id_venda) AS linhas, max(data_venda) AS ultima_venda, marca_anterior,
    count(*) FILTER (data_venda <= marca_anterior) AS atrasadas,
    if(atrasadas < linhas, 'OK', 'FALHOU') AS status
FROM loads LEFT JOIN valid_sales USING (ingerido_em)
GROUP BY ingerido_em, marca_anterior
