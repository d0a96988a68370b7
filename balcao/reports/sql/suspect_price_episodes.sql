WITH bounded AS (
    SELECT s.*,
        max(n.data_coleta) FILTER (n.data_coleta < s.data_coleta) AS opened,
        arg_max(n.preco_concorrente, n.data_coleta) FILTER (n.data_coleta < s.data_coleta) AS earlier,
        min(n.data_coleta) FILTER (n.data_coleta > s.data_coleta) AS closed
    FROM quotes_by_instant s LEFT JOIN quotes_by_instant n
        ON s.id_produto = n.id_produto AND s.nome_concorrente = n.nome_concorrente
        AND NOT n.preco_suspeito
    WHERE s.preco_suspeito
    GROUP BY ALL
), episodes AS (
    SELECT id_produto, nome_concorrente, min(data_coleta) AS inicio,
        max(data_coleta) AS ultima_coleta, count(*) AS coletas, min(preco_concorrente) AS preco_minimo,
        earlier AS preco_anterior, closed AS normalizado_em
    FROM bounded GROUP BY id_produto, nome_concorrente, opened, earlier, closed
), others AS (
    SELECT e.*, q.nome_concorrente AS other, arg_max(q.preco_suspeito, q.data_coleta) AS shares_it
    FROM episodes e LEFT JOIN quotes_by_instant q
        ON e.id_produto = q.id_produto AND e.nome_concorrente <> q.nome_concorrente
        AND q.data_coleta <= e.ultima_coleta
    GROUP BY ALL
)
SELECT * EXCLUDE (other, shares_it), count(*) FILTER (shares_it) AS outros_concorrentes
FROM others GROUP BY ALL
