SELECT id, sigla, nome, regiao.id AS regiao_id, regiao.sigla AS regiao_sigla, regiao.nome AS regiao_nome
FROM estados
