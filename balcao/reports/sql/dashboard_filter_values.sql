SELECT filtro, valor, count(*) AS linhas
FROM (
    SELECT 'canal', canal FROM displayed_sales
    UNION ALL SELECT 'segmento', segmento_cliente FROM gold_customer_segments
    UNION ALL SELECT 'regiao', regiao FROM gold_customer_segments
    UNION ALL SELECT 'categoria', categoria FROM pricing_dataset
    UNION ALL SELECT 'classificacao', classificacao FROM pricing_dataset
) choices(filtro, valor)
WHERE valor IS NOT NULL
GROUP BY ALL
