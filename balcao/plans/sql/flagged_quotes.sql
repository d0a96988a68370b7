-- Every valid quote, repeats included, with its time and its suspect flag.
WITH split AS (
    SELECT *, regexp_extract(
        trim(data_coleta, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS t
    FROM judged_quotes
    WHERE len(broken) = 0
), timed AS (
    SELECT id_produto, nome_concorrente, price,
        try_cast(trim(t.day || ' ' || t.clock) AS TIMESTAMP) - to_minutes(coalesce(
            if(t.sign = '-', -1, 1) * (60 * try_cast(t.hours AS INT) + try_cast(t.minutes AS INT)), 0
        )) AS collected
    FROM split
)
SELECT id_produto, nome_concorrente, price AS preco_concorrente, collected AS data_coleta,
    coalesce(price < 0.6 * preco_atual, false) AS preco_suspeito
FROM timed LEFT JOIN silver_products USING (id_produto)
