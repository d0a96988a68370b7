SELECT *, rank() OVER (ORDER BY -receita_media_dia, dia_semana_num) = 1 AS lider_media,
    rank() OVER (ORDER BY -receita, dia_semana_num) = 1 AS lider_total
FROM (
    SELECT dia_semana_num, dia_semana, count(DISTINCT data) AS dias, sum(receita)::DECIMAL(18, 2) AS receita,
        ((sum(receita) * 1000)::BIGINT // dias * 0.001)::DECIMAL(18, 2) AS receita_media_dia
    FROM silver_sales GROUP BY dia_semana_num, dia_semana
)
