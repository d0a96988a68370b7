"""Whole-word search for many phrases in many texts, implemented as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substr,
)

from balcao.functions.text import WORD_CHARACTERS
from balcao.operators.joins import apply_bloom_filter, lookup
from balcao.scratch import materialize, with_known_size
from balcao.session import fits_broadcast

_TOKEN_PATTERN = f"[^{WORD_CHARACTERS}][{WORD_CHARACTERS}]*"


def _tokenize(text_col: str) -> Column:
    """Prepend a space to the text and split it before every non-word character."""
    return regexp_extract_all(concat(lit(" "), text_col), lit(_TOKEN_PATTERN), 0)


def find_phrases(
    df: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    phrases: DataFrame,
    phrase_col: str,
) -> DataFrame:
    """Return one row per phrase occurrence that has no adjacent word character.

    Phrases are matched literally and may contain any number of words, including punctuation.

    Both sides are split into tokens: a non-word character followed by a possibly empty word.
    A phrase occurs between word boundaries if and only if it equals a token n-gram of the text
    with its first character removed. N-grams are generated only for the token counts found among
    the phrases, so the cost scales with text length rather than with texts times phrases.

    Args:
        df: The rows to search. All columns except `text_col` are kept.
        key_cols: Columns that identify a row.
        text_col: The column of `df` to search in.
        phrases: The phrases to find; duplicates are allowed.
        phrase_col: The column that holds the phrase, in both `phrases` and the result.
    """
    vocabulary = with_known_size(phrases.select(phrase_col).dropna().distinct())
    ngram_sizes = vocabulary.agg(collect_set(size(_tokenize(phrase_col)))).scalar()
    last_start = size("_pieces") - col("_width") + 1
    ngram = array_join(F.slice("_pieces", col("_start"), col("_width")), "")
    ngrams = (
        df.withColumns({"_pieces": _tokenize(text_col), "_widths": ngram_sizes})
        .withColumn("_width", explode("_widths"))
        .filter(last_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .withColumn(phrase_col, substr(ngram, lit(2)))
        .drop(text_col, "_pieces", "_widths", "_width", "_start")
    )
    if not fits_broadcast(vocabulary):
        # Few n-grams match a phrase, so prefilter them to avoid shuffling every text.
        ngrams = materialize(apply_bloom_filter(ngrams, vocabulary, phrase_col))
    return lookup(ngrams, vocabulary, phrase_col, "left_semi", spread_by=key_cols)
