WITH kept AS (
    SELECT *, string_split(lower(trim(
        regexp_replace(nome_cliente, '^[[:space:]]*(Sr|Sra|Srta|Dr|Dra)\.[[:space:]]*', ''), ' '
    )), ' ') AS parts
    FROM judged_customers
    WHERE len(broken) = 0
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente ORDER BY data_cadastro DESC, nome_cliente DESC, sigla DESC, pais DESC
    ) = 1
)
SELECT id_cliente,
    array_to_string(list_transform(parts, lambda part, place: if(
        place > 1 AND place < len(parts) AND part IN ('da', 'de', 'do', 'das', 'dos', 'e'),
        part,
        upper(part[:1]) || part[2:]
    )), ' ') AS nome_cliente,
    kept.nome_cliente AS nome_original, sigla AS estado, nome_estado, regiao, pais, data_cadastro
FROM kept
