-- The products of the exported and of the final catalogue, with the foreign brands each name cites.
WITH editions AS (
    SELECT 'exported' AS edition, * FROM product_states WHERE ingerido_em IS NULL
    UNION ALL
    SELECT 'final', * FROM product_states
    QUALIFY row_number() OVER (PARTITION BY id_produto ORDER BY ingerido_em DESC) = 1
), brands AS (
    SELECT DISTINCT edition, lower(marca) AS brand FROM editions WHERE trim(marca, ' ') <> ''
), citations AS (
    SELECT p.edition, id_produto, list(brand) FILTER (regexp_matches(
        lower(nome_produto), '(^|[^\pL\p{Nd}_])' || regexp_escape(brand) || '($|[^\pL\p{Nd}_])'
    )) AS cited
    FROM editions p JOIN brands b
        ON p.edition = b.edition AND brand <> lower(marca) AND contains(lower(nome_produto), brand)
    GROUP BY ALL
)
SELECT * FROM editions LEFT JOIN citations USING (edition, id_produto)
