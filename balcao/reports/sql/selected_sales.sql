-- The sales of each saved view of the commercial dashboard; an empty view has one null row.
SELECT selecao, s.*
FROM (VALUES
    ('padrao', DATE '2025-12-13', DATE '2026-01-11', NULL),
    ('online', DATE '2025-12-13', DATE '2026-01-11', 'E-commerce'),
    ('loja_natal', DATE '2025-12-19', DATE '2025-12-25', 'Loja física')
) saved(selecao, first_day, last_day, channel)
    LEFT JOIN displayed_sales s ON data BETWEEN first_day AND last_day AND canal = ifnull(channel, canal)
