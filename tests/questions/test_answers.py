"""Test answers to free-text questions. The questions and shop data are synthetic."""

import pytest
from balcao.questions.answers import free_text_question_answers
from balcao.statements import inline_dependencies
from tests.support.duck import query_exports
from tests.support.shop import customer, product, quote, sale, write_export_file

SHOP_EXPORTS = {
    "clientes": [
        customer("c1", "Ana", "SN"),
        customer("c2", "Bia", "VA"),
        customer("c3", "Caio"),
    ],
    "produtos": [
        product("p1", "Sofá", "Casa", "Zeta", 12000.0),
        product("p2", "Lupa", "Ótica", "Lume", 100.0),
        product("p3", "Lente", "Ótica", "Lume", 100.0),
    ],
    "preco_competidores": [
        quote("p1", price=13000.0),
        quote("p2", price=80.0),
        quote("p3", price=50.0),
    ],
    "vendas": [
        sale("v1", "2025-12-13 10:00", "c1", "p1", "loja_fisica", price=9000.0),
        sale("v2", "2025-12-20 10:00", "c1", "p1", "loja_fisica", price=9000.0),
        sale("v3", "2025-12-22 15:00", "c1", "p1", price=12000.0),
        sale("v4", "2025-12-23 15:00", "c2", "p2", units=2, price=100.0),
        sale("v5", "2025-12-23 16:00", "c2", "unregistered", price=50.0),
        sale("v6", units=0),
    ],
}

# Expected prefix of each answer line, keyed by question.
EXPECTED_ANSWERS = {
    "Quanto vendemos até agora?": ["Total: receita de R$ 30.250,00; 5 vendas; 6 itens"],
    "Quanto faturamos de 22/12/2025 a 23/12/2025?": [
        "Total: receita de R$ 12.250,00; 3 vendas"
    ],
    "Quanto vendemos aos sábados?": ["Total: receita de R$ 18.000,00; 2 vendas"],
    "Qual a receita de OTICA?": ["Total: receita de R$ 200,00"],
    "Quanto vende a marca Zeta online?": ["Total: receita de R$ 12.000,00"],
    "Quantos clientes temos em Serra do Norte?": [
        "Total: 2 clientes; receita de R$ 30.000,00; 3 vendas; ticket médio de R$ 10.000,00"
    ],
    "Quanto os VIPs representam da receita?": [
        "Total: receita de R$ 30.000,00; 3 vendas; ticket médio de R$ 10.000,00; 1 clientes; 99,2%"
    ],
    "Qual é o canal preferido dos clientes VIP?": ["Loja física: ", "E-commerce: "],
    "Qual horário vende menos?": ["16: ", "15: ", "10: "],
    "Qual dia da semana vende mais?": [
        "Segunda: média por dia de R$ 12.000,00",
        "Sábado: média por dia de R$ 9.000,00; 2 dias; receita de R$ 18.000,00; 2 vendas; 2 itens; "
        "ticket médio de R$ 9.000,00; maior receita total",
        "Terça: ",
    ],
    "Quais são os 2 produtos de maior receita?": ["Sofá / p1: ", "Lupa / p2: "],
    "Dos 2 melhores clientes, quais são do Sudeste?": ["Ana / c1: "],
    "Dos 2 produtos que mais faturam, quais estão acima do mercado?": ["Lupa / p2: "],
    "Entre os 1 produtos que mais faturam, quais estão acima do mercado?": [
        "Nenhum resultado."
    ],
    "Quantos produtos estão mais caros que todos?": [
        "Confirmado: 1 produtos; receita de R$ 200,00",
        "A confirmar (preço suspeito): 1 produtos",
        "Total: 2 produtos; receita de R$ 200,00; Suspeitos: Ótica",
    ],
    "Que categorias estão acima do mercado?": [
        "Ótica: 25,00% acima do mercado; 1 produtos"
    ],
    "Que preços suspeitos devemos conferir?": ["Lente / p3: nosso preço de R$ 100,00"],
    "Quantas vendas são de produtos não cadastrados?": [
        "Venda de produto não cadastrado: 1 casos; R$ 50,00, que continuam na receita total; 0,17%"
    ],
    "Quais clientes nunca compraram?": ["Caio / c3: "],
    "Quantos clientes compraram?": ["Total: 2 compradores"],
    "Quantos clientes não compraram?": ["Total: 1 clientes"],
    "Quais clientes não compraram na loja física?": ["Bia / c2: ", "Caio / c3: "],
    "Quais produtos nunca foram vendidos?": ["Lente / p3: "],
    "Quantos produtos temos na categoria Ótica?": ["Total: 2 produtos"],
    "Quantos VIPs temos?": ["Total: 1 clientes"],
    "Qual foi a receita em 2025?": ["Total: receita de R$ 30.250,00"],
    "Qual foi a receita em 2026?": ["Total: receita de R$ 0,00; 0 vendas"],
    "Qual foi a receita fora do Sudeste?": ["Total: receita de R$ 250,00"],
    "Qual foi a receita do produto LUPA?": ["Total: receita de R$ 200,00"],
    "Quantos produtos premium estão mais caros que todos os concorrentes?": [
        "Total: 0 produtos"
    ],
    "Qual canal teve o maior número de vendas?": [
        "E-commerce: 3 vendas",
        "Loja física: 2 vendas",
    ],
    "Quais são os dois produtos de menor receita?": [
        "Produto não cadastrado",
        "Lupa / p2: ",
    ],
    "Quantos produtos há em cada posição de preço?": [
        "Mais caro que todos: 2 produtos; 1 confirmados; 1 suspeitos",
        "Mais barato que todos: 1 produtos",
    ],
    "Quantas regras de qualidade têm severidade alerta, por tabela?": [
        "silver.vendas: 1 casos",
        "silver.preco_competidores: 1 casos",
        "silver.produtos: 0 casos",
    ],
}
EXPECTED_REFUSALS = {
    "Qual produto dá mais lucro?": "lucro",
    "Como foram as vendas de ontem?": "data relativa",
    "Quanto vendemos nos últimos 7 dias?": "data relativa",
    "Quanto vendemos em 25/12?": "data incompleta",
    "Quanto vendemos em dezembro?": "data incompleta",
    "Quanto vendemos em 30/02/2026?": "data impossível",
    "Vai chover? '); DROP TABLE x": "assunto desconhecido",
    "": "assunto desconhecido",
    None: "assunto desconhecido",
    "Quanto vendemos há 3 dias?": "data relativa",
    "Quanto vendemos este ano?": "data relativa",
    "Qual foi a receita do produto XYZ123?": "nome desconhecido",
    "Qual foi a receita da marca Inexistente?": "nome desconhecido",
    "Qual a receita por forma de pagamento?": "palavras desconhecidas",
    "Quantos produtos estão mais caros que todos em 2025?": "cruzamento indisponível",
    "Quantas vendas são de produtos não cadastrados no Sul?": "cruzamento indisponível",
}


def test_answers_to_exported_questions_match_reference_sql_in_order(
    spark, samples, tmp_path
):
    reference_queries = {
        "Qual a receita por marca?": """
            SELECT marca, sum(receita) FROM gold_sales_wide GROUP BY 1 ORDER BY 2 DESC, 1""",
        "Quais os 1000 melhores clientes?": """
            SELECT id_cliente, receita FROM gold_customer_segments ORDER BY 2 DESC, 1 LIMIT 1000""",
        "Quais produtos não têm preço suspeito?": """
            SELECT id_produto, receita FROM gold_price_position
            WHERE NOT possui_preco_suspeito ORDER BY 2 DESC, 1""",
        "Quantos clientes compraram por hora em janeiro de 2026?": """
            SELECT printf('%02d', hora), count(DISTINCT id_cliente) FROM silver_sales
            WHERE year(data) = 2026 GROUP BY 1 ORDER BY 1""",
        "Quais os 2 produtos com mais vendas em cada faixa de preço?": """
            SELECT faixa_preco || ' / ' || id_produto, total_vendas FROM gold_product_sales
            QUALIFY rank() OVER (PARTITION BY faixa_preco ORDER BY -total_vendas, id_produto) <= 2
            ORDER BY 2 DESC, 1""",
    }
    for export_path in (samples / "sf0.001").iterdir():
        if export_path.stem != "perguntas":
            (tmp_path / export_path.name).symlink_to(export_path)
    write_export_file(
        tmp_path / "perguntas.parquet", "perguntas", enumerate(reference_queries)
    )

    answer_rows = (
        free_text_question_answers(spark, str(tmp_path)).orderBy("posicao").collect()
    )
    for question, sql in reference_queries.items():
        _, expected_rows = query_exports(tmp_path, inline_dependencies(sql))
        actual = [
            (row.posicao, (row.chave, row.valor))
            for row in answer_rows
            if row.pergunta == question
        ]
        assert actual == list(enumerate(expected_rows, 1))
