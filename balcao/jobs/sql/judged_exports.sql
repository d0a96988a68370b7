-- Every row of the four exports with the fail rules it breaks.
SELECT 'vendas' AS tabela, id_venda AS chave, broken FROM judged_sales WHERE ingerido_em IS NULL
UNION ALL SELECT 'produtos', id_produto, broken FROM judged_products WHERE ingerido_em IS NULL
UNION ALL SELECT 'clientes', id_cliente, broken FROM judged_customers
UNION ALL SELECT 'preco_competidores', id_produto, broken FROM judged_quotes
