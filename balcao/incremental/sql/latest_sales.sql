-- The winning version of every sale after all deliveries, and where its versions came from.
SELECT * EXCLUDE (best_of_load), CASE count(ingerido_em) OVER same_sale
    WHEN 0 THEN 'MANTIDA' WHEN count(*) OVER same_sale THEN 'INSERIDA' ELSE 'ATUALIZADA'
END AS origem
FROM valid_sales
WHERE best_of_load
WINDOW same_sale AS (PARTITION BY id_venda)
QUALIFY ingerido_em IS NOT DISTINCT FROM max(ingerido_em) OVER same_sale
