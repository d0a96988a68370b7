import random
import re

import pytest

from balcao.operators.phrases import find_phrases
from tests.support.frames import collect_multiset, create_df, get_physical_plan


def run_phrase_search(spark, texts, phrases):
    texts_df = create_df(spark, "id int, text string", enumerate(texts))
    phrases_df = create_df(spark, "phrase string", zip(phrases))
    return find_phrases(texts_df, ["id"], "text", phrases_df, "phrase")


def find_phrases_brute_force(texts, phrases):
    return {
        (text_id, phrase)
        for text_id, text in enumerate(texts)
        for phrase in phrases
        if text and phrase and re.search(rf"(?<!\w){re.escape(phrase)}(?!\w)", text)
    }


def test_phrases_are_literal_and_match_whole_words_only(spark):
    texts = [
        "tv lg 50",
        "algodão",
        "c++ já",
        "cxx",
        "vale sul",
        "vale  sul",
        "(lg)",
        "lg_",
        None,
    ]
    matches_df = run_phrase_search(
        spark, texts, ["lg", "c++", "c..", "vale sul", "vale", "lg", None]
    )
    expected = {
        (0, "lg"),
        (2, "c++"),
        (4, "vale sul"),
        (4, "vale"),
        (5, "vale"),
        (6, "lg"),
    }
    assert set(collect_multiset(matches_df, "id", "phrase")) == expected
    assert "NestedLoopJoin" not in get_physical_plan(matches_df)


def test_finds_phrase_at_end_of_long_text(spark):
    matches_df = run_phrase_search(spark, [5000 * "bola " + "vale sul"], ["vale sul"])
    assert set(collect_multiset(matches_df, "id", "phrase")) == {(0, "vale sul")}


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_phrase_search_matches_brute_force(request, session):
    rng = random.Random(0)

    def generate_strings(count, max_length):
        lengths = (rng.randint(1, max_length) for _ in range(count))
        return ["".join(rng.choices("aaé1_  +.'\n😀", k=length)) for length in lengths]

    texts = generate_strings(300, max_length=14)
    phrases = generate_strings(120, max_length=4)
    matches_df = run_phrase_search(request.getfixturevalue(session), texts, phrases)
    assert set(
        collect_multiset(matches_df, "id", "phrase")
    ) == find_phrases_brute_force(texts, phrases)
