SELECT tabela, chave, array_to_string(broken, ',') AS regras FROM judged_exports WHERE len(broken) > 0
