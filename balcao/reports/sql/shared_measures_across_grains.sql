WITH sources(fonte, refused) AS (VALUES
    ('vendas_temporais', ['compradores']),
    ('vendas_produtos', ['compradores', 'receita_media_dia']),
    ('clientes_segmentacao', ['receita_media_dia', 'itens_vendidos']),
    ('vendas_detalhadas', [])
), measured AS (
    SELECT fonte, refused,
        unnest(['receita', 'vendas', 'itens_vendidos', 'ticket_medio', 'receita_media_dia', 'compradores']) AS medida,
        unnest([
            ifnull(sum(receita), 0)::DECIMAL(18, 2),
            count(id_venda),
            ifnull(sum(quantidade), 0)::BIGINT,
            ((sum(receita) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2),
            ((sum(receita) * 1000)::BIGINT // nullif(count(DISTINCT data), 0) * 0.001)::DECIMAL(18, 2),
            count(DISTINCT id_cliente)
        ]) AS figure
    FROM sources LEFT JOIN gold_sales_wide ON fonte <> 'clientes_segmentacao' OR regiao IS NOT NULL
    GROUP BY fonte, refused
)
SELECT fonte, medida, NOT list_contains(refused, medida) AS permitida,
    if(permitida, figure, NULL)::DECIMAL(18, 2) AS valor
FROM measured
