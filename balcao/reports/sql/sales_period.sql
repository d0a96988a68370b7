SELECT ifnull(s.canal_venda, 'Total') AS canal_venda, min(data) AS inicio, max(data) AS fim,
    count(DISTINCT data) AS dias_com_venda, ifnull(fim - inicio + 1, 0) - dias_com_venda AS dias_sem_venda,
    (inicio = '2025-12-13' AND fim = '2026-01-11') IS TRUE AS confere
FROM silver_sales s GROUP BY ROLLUP (s.canal_venda)
