WITH sold AS (
    SELECT id_produto, nome_produto, categoria, marca, faixa_preco, produto_cadastrado,
        count(*) AS total_vendas, sum(quantidade)::BIGINT AS itens_vendidos,
        sum(s.receita)::DECIMAL(18, 2) AS receita,
        ((sum(s.receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS ticket_medio
    FROM labelled_sales s GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (ORDER BY -receita, id_produto)::INT AS ranking_receita FROM sold
)
SELECT *, count(*) OVER (PARTITION BY categoria ORDER BY ranking_receita)::INT AS ranking_na_categoria
FROM ranked
