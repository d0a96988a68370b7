-- Every valid sale row, exported (null load time) or delivered, repeats included.
SELECT id_venda, data_venda, data_venda::DATE AS data, hour(data_venda)::INT AS hora,
    (dayofweek(data_venda) + 1)::INT AS dia_semana_num,
    ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dia_semana_num] AS dia_semana,
    id_cliente, id_produto, canal_venda, quantidade, price AS preco_unitario,
    try_cast(quantidade * price AS DECIMAL(18, 2)) AS receita, ingerido_em,
    row_number() OVER (
        PARTITION BY id_venda, ingerido_em
        ORDER BY data_venda DESC, id_cliente DESC, id_produto DESC, canal_venda DESC,
            quantidade DESC, price DESC
    ) = 1 AS best_of_load
FROM judged_sales
WHERE len(broken) = 0
