"""Text quality classification using gradient-boosted trees on language-agnostic features."""

import string
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from balcao.llm.batches import apply_text_udf
from balcao.llm.boosting import BoostingConfig, Forest, fit_forest
from balcao.llm.corpus import TRAINING_ROWS, text_or_empty, sample_labelled_rows
from balcao.scratch import materialize


class TextStatistics(NamedTuple):
    """Quality model features. The `*_share` fields are ratios in [0, 1], and 0 for empty text."""

    words: float
    word_length: float
    line_words: float
    distinct_word_share: float
    top_word_share: float
    short_word_share: float
    stutter_share: float
    repeated_line_share: float
    finished_line_share: float
    compressed_share: float
    upper_share: float
    digit_share: float
    stop_share: float
    exclamation_share: float
    bar_share: float
    symbol_share: float


# Character classes for the last six `TextStatistics` fields, in field order.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "|\t",
    "#$%&*+<=>@^_{}~",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES]
)


def statistics_of(text: str) -> TextStatistics:
    """Compute quality features over the full text."""
    data = text.encode()
    words = data.lower().split()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    n_bytes = len(data) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return TextStatistics(
        len(words),
        word_lengths.sum() / n_words,
        len(words) / n_lines,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
        min(len(zlib.compress(data, 1)), len(data)) / n_bytes,
        *(_CHARACTER_CLASS_MASKS @ histogram / n_bytes),
    )


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and a `statistics` array in `TextStatistics` field order."""
    statistics = apply_text_udf(statistics_of, "array<double>", text_or_empty())
    return docs_df.select("doc_id", statistics.alias("statistics"))


def _matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(TextStatistics._fields))


def train_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    training_rows: int = TRAINING_ROWS,
) -> Forest:
    """Fit a forest on at most `training_rows` labelled documents, deduplicated by id.

    Features, not text, are collected to the driver. The model is independent of row order and
    partitioning.
    """
    sample = (
        sample_labelled_rows(features_df, labels_df, training_rows)
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = _matrix(sample["statistics"].combine_chunks())
    return fit_forest(feature_matrix, sample["label"].to_numpy(), config)


def predict(features_df: DataFrame, forest: Forest) -> DataFrame:
    """Return each document's `doc_id` and `score`, the predicted probability of label 1."""

    def predict_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.predict(_matrix(statistics)))

    return features_df.select(
        "doc_id", arrow_udf(predict_batch, "double")("statistics").alias("score")
    )


def score_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Compute features once, train on documents with a `label`, and `score` every document.

    Null or empty text is scored with all-zero features. Without labels, every score is 0.5.
    Long texts are not truncated. Returns one row per input row, including duplicates and rows with
    null ids. Other columns are ignored, and empty input produces an empty result.
    """
    features_df = materialize(compute_text_statistics(docs_df))
    return predict(
        features_df, train_quality_model(features_df, labels_df, config, training_rows)
    )
