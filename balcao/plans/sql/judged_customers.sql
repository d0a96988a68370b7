-- Every raw customer row with its state and the fail rules it breaks.
SELECT c.*, e.sigla, e.nome AS nome_estado, e.regiao.nome AS regiao, list_filter([
    if(c.id_cliente IS NULL, 'id_cliente_preenchido', NULL),
    if(e.regiao.nome IS NULL, 'regiao_preenchida', NULL)
], lambda name: name IS NOT NULL) AS broken
FROM clientes c LEFT JOIN estados e ON upper(trim(c.estado, ' ')) = e.sigla
