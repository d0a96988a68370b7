"""A baseline unigram language model with add-one (Laplace) smoothing.

The vocabulary grows with the corpus, so it is never collected or broadcast in full. A bounded
number of the most frequent words is broadcast and scored map-side. This removes most tokens and
every hot key from the join that scores the remaining words.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    sequence,
)
from pyspark.sql.types import StructType

from balcao.llm.batches import Batches, batches_of_size, to_list_array, slice_batches
from balcao.llm.corpus import version, text_or_empty
from balcao.llm.words import TEXT_BYTES_PER_BATCH, Words, split_words
from balcao.operators.joins import lookup
from balcao.scratch import materialize

MAX_COMMON_WORDS = 250_000
# Maximum length of a broadcast word in bytes, which bounds the broadcast size.
_MAX_COMMON_WORD_LENGTH = 64
# Rarer words are not broadcast candidates, which bounds how many a single task has to sort.
_MIN_COMMON_WORD_FREQUENCY = 5e-8


def count_words(docs: DataFrame, train_filter: Column) -> DataFrame:
    """Return each `word` with its frequency in training documents (`count`) and in all (`uses`)."""

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            words = Words.of(batch["text"])
            train_mask = np.repeat(
                batch["learned"].to_numpy(False), np.diff(words.bounds)
            )
            train_counts = np.bincount(
                words.numbers[train_mask], minlength=len(words.distinct)
            )
            total_counts = np.bincount(words.numbers)
            yield pa.record_batch(
                {"word": words.distinct, "count": train_counts, "uses": total_counts}
            )

    return (
        docs.select(
            text_or_empty().alias("text"),
            train_filter.eqNullSafe(True).alias("learned"),
        )
        .mapInArrow(count_partition, "word string, count long, uses long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )


def _score_common_words(
    docs: DataFrame, counts: DataFrame, max_words: int
) -> DataFrame:
    """Return each document's partial sums over the top `max_words` words, plus its `rare` words."""
    short_words = counts.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    top_words = (
        short_words.orderBy(desc("uses"), "word")
        .limit(max_words)
        .select("word", "count")
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(top_words.toArrow())

    def score_partition(batches: Batches) -> Batches:
        # Append a zero count as a sentinel for rare words, which map to index -1.
        train_counts = np.append(broadcast_vocab.value["count"].to_numpy(), 0)
        is_known = np.sign(train_counts)
        log_counts = np.log10(train_counts + 1)
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            words, offsets = split_words(batch["text"])
            word_ids = (
                pc.index_in(words, broadcast_vocab.value["word"])
                .fill_null(-1)
                .to_numpy()
            )
            rare_positions = np.flatnonzero(word_ids < 0)
            yield pa.record_batch(
                {
                    "version": batch["version"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(is_known.take(word_ids), offsets[:-1]),
                    "log_counts": np.add.reduceat(
                        log_counts.take(word_ids), offsets[:-1]
                    ),
                    "rare": to_list_array(
                        words.take(rare_positions),
                        np.diff(rare_positions.searchsorted(offsets)),
                    ),
                }
            )

    texts = docs.select(version(), text_or_empty().alias("text"))
    sums_schema = StructType.fromDDL(
        "n_tokens long, n_known long, log_counts double, rare array<string>"
    )
    return texts.mapInArrow(
        score_partition, StructType([texts.schema["version"], *sums_schema])
    )


def compute_unigram_scores(
    docs: DataFrame, train_filter: Column, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score every document using word counts from the documents that match `train_filter`.

    A text's tokens are its words plus an end marker, so a null or empty text has one token. Returns
    `doc_id`, `version`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and
    `base_score` (the log10 probability). `max_common_words` does not affect the results.
    """
    with batches_of_size(docs.sparkSession, TEXT_BYTES_PER_BATCH):
        counts = materialize(count_words(docs, train_filter))
        totals = counts.agg(
            F.sum("count"), count_if(col("count") > 0), F.sum("uses")
        ).first()
        train_tokens, vocab_size, total_tokens = (total or 0 for total in totals)
        frequent_words = counts.filter(
            col("uses") >= total_tokens * _MIN_COMMON_WORD_FREQUENCY
        )
        common_scores = materialize(
            _score_common_words(docs, frequent_words, max_common_words)
        )

    rare_words = common_scores.select("version", explode("rare").alias("word"))
    known_words = counts.filter("count > 0").select("word", "count")
    rare_scores = lookup(
        rare_words, known_words, "word", "inner", spread_by=["version"]
    ).select(
        "version", lit(1).alias("n_known"), log10(col("count") + 1).alias("log_counts")
    )
    # Duplicate rows each add to the sums, so divide by their count and explode to restore them.
    n_copies = count("n_tokens")
    score = F.sum("log_counts") / n_copies - F.max("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return (
        common_scores.drop("rare")
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("version")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            (F.sum("n_known") / n_copies).cast("long").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
            sequence(lit(1), n_copies).alias("copies"),
        )
        .select("version.doc_id", "*", explode("copies").alias("copy"))
        .drop("copies", "copy")
    )
