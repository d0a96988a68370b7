SELECT id_cliente, nome_cliente, estado, regiao, data_cadastro,
    ((SELECT max(data) FROM silver_sales) - data_cadastro::DATE)::INT AS dias_desde_cadastro
FROM silver_customers ANTI JOIN silver_sales USING (id_cliente)
