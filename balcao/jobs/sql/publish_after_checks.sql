WITH objections AS (
    SELECT tabela, teste::VARCHAR AS failed
    FROM failing_checks
        JOIN (VALUES (8, 'clientes_segmentacao'), (17, 'vendas_detalhadas')) gates(teste, tabela) USING (teste)
)
SELECT tabela, linhas AS linhas_candidatas, ifnull(failed, '') AS testes_falhos,
    failed IS NULL AS publicada, if(failed IS NULL, linhas, NULL) AS linhas_visiveis
FROM table_sizes LEFT JOIN objections USING (tabela)
WHERE camada = 'gold'
