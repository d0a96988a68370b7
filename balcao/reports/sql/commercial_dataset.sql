SELECT id_venda, data_venda, data, dia_semana, dia_semana_num, hora, canal, id_produto, nome_produto,
    categoria, quantidade, receita
FROM selected_sales
WHERE selecao = 'padrao' AND id_venda IS NOT NULL
