SELECT *,
    (((receita_afetada::DECIMAL(38, 2) * 100)::HUGEINT * 100000
        // (SELECT sum(receita) * 100 FROM silver_sales)::HUGEINT)::INT
        * 0.001)::DECIMAL(5, 2) AS pct_da_receita,
    rank() OVER (
        ORDER BY list_position(['ALERTA', 'INFORMATIVO', 'CORRIGIDO'], severidade), -linhas_afetadas, regra
    )::INT AS ordem
FROM gold_quality_scoreboard
