from balcao.functions import text
from balcao.vocabulary import HONORIFICS, NAME_PARTICLES
from tests.support.frames import evaluate, create_df

# Synthetic names: (raw name, display name, whether an honorific was removed).
NAME_CASES = [
    ("Sra. LUA DA SERRA", "Lua da Serra", True),
    ("  Dr. joão dos rios e vales", "João dos Rios e Vales", True),
    ("\tSrta.\nÉrica", "Érica", True),
    ("Dr. Sra. Ana", "Sra. Ana", True),
    ("Dra.", "", True),
    ("SR. IVO", "Sr. Ivo", False),
    ("Sramos Lima", "Sramos Lima", False),
    ("da Lua Da Da Serra de", "Da Lua da da Serra De", False),
    ("ana-rosa  d'ávila ", "Ana-rosa  D'ávila", False),
    ("", "", False),
    (None, None, None),
]
RAW_NAME_ROWS = [(raw_name,) for raw_name, _, _ in NAME_CASES]


def test_strips_one_honorific_and_title_cases_names(spark):
    display_name = text.title_case_name(
        text.strip_honorific("name", HONORIFICS), NAME_PARTICLES
    )
    assert evaluate(spark, display_name, "name string", RAW_NAME_ROWS) == [
        name for _, name, _ in NAME_CASES
    ]


def test_has_honorific_is_consistent_with_strip_honorific(spark):
    actual = evaluate(
        spark, text.has_honorific("name", HONORIFICS), "name string", RAW_NAME_ROWS
    )
    assert actual == [stripped for _, _, stripped in NAME_CASES]


def test_words_extracts_unicode_alphanumeric_tokens(spark):
    actual = evaluate(
        spark, text.words("text"), "text string", zip(["Pão-de-ló 2X 😀", ""])
    )
    assert actual == [["pão", "de", "ló", "2x"], []]


def test_concat_distinct_sorts_by_code_point_and_drops_duplicates_and_nulls(spark):
    names_df = create_df(spark, "name string", zip(["b", "Á", None, "B", "b"]))
    assert names_df.agg(text.concat_distinct("name")).first()[0] == "B, b, Á"


def test_null_safe_key_distinguishes_null_from_strings(spark):
    keys = evaluate(
        spark, text.null_safe_key("text"), "text string", zip([None, "", "=", "null"])
    )
    assert None not in keys and len(set(keys)) == 4
