-- The customers of each saved view of the customer dashboard; an empty view has one null row.
SELECT *
FROM (VALUES ('todos'), ('norte_nordeste'), ('melhores_sudeste')) saved(selecao)
    LEFT JOIN gold_customer_segments ON CASE selecao
        WHEN 'norte_nordeste' THEN regiao IN ('Norte', 'Nordeste')
        WHEN 'melhores_sudeste' THEN regiao = 'Sudeste' AND segmento_cliente <> 'REGULAR'
        ELSE true
    END
