-- Every clean sale with its product's labels and the display name of its channel.
SELECT *, if(canal_venda = 'ecommerce', 'E-commerce', 'Loja física') AS canal FROM labelled_sales
