SELECT count(*) AS produtos, count(id_mais_caro_confirmado) AS mais_caros_confirmados,
    sum(receita_mais_caro_confirmado)::DECIMAL(18, 2) AS receita_mais_caros_confirmados,
    count(id_suspeito) AS produtos_suspeitos, avg(dif_vs_media) AS dif_media_mercado
FROM pricing_dataset
