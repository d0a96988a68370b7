SELECT *, (dif_confirmados > 0) IS TRUE AS mais_cara,
    rank() OVER (ORDER BY dif_confirmados DESC NULLS LAST, categoria NULLS LAST)::INT AS posicao
FROM (
    SELECT categoria, count(*) - count(id_suspeito) AS confirmados, count(id_suspeito) AS suspeitos,
        avg(dif_vs_media) FILTER (id_suspeito IS NULL) AS dif_confirmados, avg(dif_vs_media) AS dif_todos
    FROM pricing_dataset GROUP BY categoria
)
