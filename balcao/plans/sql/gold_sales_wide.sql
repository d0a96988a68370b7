SELECT id_venda, data_venda, data, dia_semana, dia_semana_num, hora, canal_venda,
    id_produto, nome_produto, categoria, marca, faixa_preco,
    id_cliente, nome_cliente, estado, regiao, segmento_cliente,
    quantidade, preco_unitario, s.receita, produto_cadastrado, venda_antes_do_cadastro
FROM labelled_sales s LEFT JOIN gold_customer_segments USING (id_cliente)
