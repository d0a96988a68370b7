SELECT *, (SELECT count(*) FROM failing_checks)::INT AS testes_falhos FROM table_sizes
