WITH days(regra, data, avaliadas, falhas) AS (
    SELECT 'produto_cadastrado', data, count(*), count(*) FILTER (NOT produto_cadastrado)
    FROM silver_sales GROUP BY 2
    UNION ALL
    SELECT 'preco_plausivel', data_coleta::DATE, count(*), count(*) FILTER (preco_suspeito)
    FROM silver_competitor_prices WHERE data_coleta IS NOT NULL GROUP BY 2
)
SELECT *, falhas / avaliadas AS taxa, if(
    regra = 'produto_cadastrado',
    100 * falhas >= avaliadas,
    (falhas * lag(avaliadas) OVER by_day > avaliadas * lag(falhas) OVER by_day) IS TRUE
) AS alerta
FROM days
WINDOW by_day AS (PARTITION BY regra ORDER BY data)
