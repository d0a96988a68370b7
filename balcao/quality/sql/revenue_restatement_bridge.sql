-- Compares the whole table of sales just before and just after each load.
WITH loads AS (SELECT DISTINCT ingerido_em AS loaded FROM vendas_lotes),
books AS (
    SELECT loaded, included, id_venda, data, receita
    FROM valid_sales, (SELECT loaded, unnest([false, true]) AS included FROM loads)
    WHERE best_of_load
        AND (ingerido_em IS NULL OR ingerido_em < loaded OR included AND ingerido_em = loaded)
    QUALIFY row_number() OVER (PARTITION BY loaded, included, id_venda ORDER BY ingerido_em DESC) = 1
), compared AS (
    SELECT loaded, a.data AS new_day, b.data AS old_day,
        ifnull(a.receita, 0) AS new_amount, ifnull(b.receita, 0) AS old_amount,
        a.data IS DISTINCT FROM b.data OR a.receita IS DISTINCT FROM b.receita AS changed,
        unnest(list_distinct([a.data, b.data])) AS booked
    FROM (SELECT * FROM books WHERE included) a
        LEFT JOIN (SELECT * FROM books WHERE NOT included) b USING (loaded, id_venda)
)
SELECT loaded AS ingerido_em, booked AS data, count(*) FILTER (changed) AS vendas_afetadas,
    sum(if(booked = old_day, old_amount, 0))::DECIMAL(18, 2) AS receita_antes,
    sum(if(old_day IS NULL, new_amount, 0))::DECIMAL(18, 2) AS receita_novas,
    sum(if(old_day <> new_day, if(booked = new_day, old_amount, -old_amount), 0))::DECIMAL(18, 2)
        AS receita_movida,
    sum(if(old_day IS NOT NULL AND booked = new_day, new_amount - old_amount, 0))::DECIMAL(18, 2)
        AS receita_corrigida,
    sum(if(booked = new_day, new_amount, 0))::DECIMAL(18, 2) AS receita_depois
FROM compared GROUP BY ALL HAVING vendas_afetadas > 0
