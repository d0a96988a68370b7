WITH dearer AS (SELECT * FROM pricing_dataset WHERE dif_vs_media > 0)
SELECT situacao_preco AS situacao, count(*) AS produtos, sum(receita)::DECIMAL(18, 2) AS receita,
    ifnull(string_agg(DISTINCT categoria, ', ' ORDER BY categoria), '') AS categorias
FROM dearer GROUP BY situacao_preco
UNION ALL
SELECT 'Total', count(*), sum(receita)::DECIMAL(18, 2), 'Suspeitos: '
    || ifnull(string_agg(DISTINCT categoria, ', ' ORDER BY categoria) FILTER (possui_preco_suspeito), 'nenhum')
FROM dearer
