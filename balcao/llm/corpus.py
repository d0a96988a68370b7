"""Shared helpers for corpus operators: text columns, document keys, folds and labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from balcao.scratch import materialize

# Default limit on the number of labelled documents used to train a classifier.
TRAINING_ROWS = 100_000


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs_df.select("doc_id", text_or_empty().alias("text"))


def version() -> Column:
    """Build a join key from `doc_id` and a text hash, to disambiguate null or reused ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("digest")).alias("version")


def pack_rows(docs_df: DataFrame) -> DataFrame:
    """Select `version` and nest all columns in a `row` struct to avoid name collisions in joins."""
    return docs_df.select(version(), struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_rows(
    df: DataFrame, labels_df: DataFrame, most: int = TRAINING_ROWS
) -> DataFrame:
    """Sample up to `most` labelled ids by hash and return their rows with a `label` column.

    `labels_df` has `doc_id` and a `label` of 0 or 1. Other labels and null ids are ignored, and an
    id with both labels counts as 1. The limit lets the sample be broadcast to avoid shuffling `df`.
    """
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    # Prefilter to about twice the sample size so the final sort stays small for any label count.
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_df = (
        valid_df.filter(normalized_hash * valid_df.count() < 2 * most)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(normalized_hash, "doc_id")
        .limit(most)
    )
    return df.join(broadcast(materialize(sampled_df)), "doc_id")
