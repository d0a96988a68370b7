"""Test the question parser. The questions are synthetic."""

import random
from contextlib import suppress
from datetime import date

import pytest

from balcao import Period
from balcao.questions.reading import (
    ColumnFilter,
    Name,
    UnanswerableError,
    parse_question,
)

NAMES = [
    Name("estado", "MT", "mato grosso"),
    Name("estado", "MS", "mato grosso do sul"),
    Name("estado", "PA", "para"),
    Name("nome_produto", "Forno 110/220", "forno 110 220"),
]


@pytest.mark.parametrize(
    ("text", "choices"),
    [
        ("Quanto vendemos no Mato Grosso do Sul?", ["estado = MS"]),
        ("Quanto vendemos no MATO GROSSO e no Pará?", ["estado = MT ou PA"]),
        ("Quanto vendemos para clientes do Sul?", ["regiao = Sul"]),
        ("Quanto vendemos no fim de semana?", ["dia_semana = Sábado ou Domingo"]),
        ("Quantas vendas há por dia da semana?", []),
        ("Quanto vendeu o produto Forno 110/220?", ["nome_produto = Forno 110/220"]),
        (
            'Quantas linhas a regra "Preço de concorrente abaixo de 60% do nosso" afeta?',
            ["regra = Preço de concorrente abaixo de 60% do nosso"],
        ),
        ("Receita dos clientes que não são VIP", ["segmento_cliente fora de VIP"]),
        (
            "Receita fora do Sul e da região Norte na loja física",
            ["regiao fora de Sul ou Norte", "canal_venda = loja_fisica"],
        ),
    ],
)
def test_each_term_maps_to_one_filter_and_negation_is_scoped_to_its_list(text, choices):
    assert [*map(str, parse_question(text, NAMES).choices)] == choices


def test_filter_includes_all_spelling_variants():
    names = [Name("categoria", "Ótica", "otica"), Name("categoria", "ótica ", "otica")]
    (column_filter,) = parse_question("Receita de Ótica", names).choices
    assert column_filter == ColumnFilter("categoria", ("Ótica", "ótica "))


@pytest.mark.parametrize(
    ("text", "first", "last"),
    [
        ("Vendas em 10/3/2026", "2026-03-10", "2026-03-10"),
        ("Vendas de 05/03/2026 até 10/03/2026", "2026-03-05", "2026-03-10"),
        ("Vendas desde 10/03/2026 até agora", "2026-03-10", "9999-12-31"),
        ("Vendas depois do dia 10/03/2026", "2026-03-11", "9999-12-31"),
        ("Vendas até o dia 10/03/2026", "0001-01-01", "2026-03-10"),
        ("Vendas antes de 10/03/2026", "0001-01-01", "2026-03-09"),
        ("Vendas no mês de fevereiro de 2024", "2024-02-01", "2024-02-29"),
        ("Vendas entre 2024 e março de 2025", "2024-01-01", "2025-03-31"),
    ],
)
def test_parses_dates_months_and_years_into_period(text, first, last):
    (date_filter,) = parse_question(text).choices
    assert date_filter.values == Period(
        date.fromisoformat(first), date.fromisoformat(last)
    )


@pytest.mark.parametrize(
    ("text", "places"),
    [
        ("Em 05/03/2026, quais foram os 3 melhores produtos?", 3),
        ("Em 05/03/2026, quais foram os melhores produtos?", 10),
        ("Quais os 2025 melhores clientes de 2026?", 2025),
        ("Top 12.500 clientes", 12_500),
        ("As cento e vinte e duas marcas que mais faturam", 122),
        ("Qual a receita por marca?", None),
    ],
)
def test_limit_is_parsed_only_for_rankings_and_never_from_dates(text, places):
    ranking = parse_question(text).ranking
    assert (ranking and ranking.places) == places


@pytest.mark.parametrize(
    "text",
    [
        "Qual é a segunda maior categoria?",
        "Quais clientes fizeram mais de 3 compras?",
        "Quantos clientes não cadastrados compraram?",
        "Quantos produtos não cadastrados temos?",
        "Quantas categorias temos?",
        "Qual a receita média por cliente?",
        "Qual o produto mais caro?",
        "Qual canal vende mais e qual vende menos?",
        "Quanto vendemos em 05/01/2026 e 07/01/2026?",
        "Qual a receita dos clientes que compraram na loja física?",
        "Quais clientes compraram na loja física e nunca compraram no e-commerce?",
        "Quantos clientes foram cadastrados em 2025?",
        "Quantos clientes fizeram uma compra?",
        "Quantos produtos têm receita acima da média?",
        "Qual a maior venda por canal?",
        "Quanto vendemos no Sul ou na loja física?",
    ],
)
def test_rejects_questions_with_unparsed_words_numbers_or_negations(text):
    with pytest.raises(UnanswerableError):
        parse_question(text)


def test_fuzzed_input_is_parsed_or_raises_unanswerable_error():
    words = """quais quantos dos de a em e por cada não fora mais menos melhores que 0 3 mil 2025
        31/12/9999 00/00/0000 1/2 ٣ dezembro antes depois entre clientes produtos região sul para
        vip receita vendas compraram faturam suspeitos qualidade ( \\ _1 İ""".split()
    rng = random.Random(0)
    for _ in range(3000):
        with suppress(UnanswerableError):
            parse_question(" ".join(rng.choices(words, k=rng.randint(1, 7))), NAMES)
