"""Deduplication by key and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from balcao.functions.columns import quoted
from balcao.operators.joins import split_by_bloom_filter
from balcao.scratch import materialize
from balcao.session import fits_broadcast


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_cols` per key, compared in order with nulls lowest.

    The remaining columns break ties, so the result is independent of row order and partitioning.
    Null is treated as a regular key value. Partial aggregation runs before the shuffle, so heavily
    duplicated keys do not cause skew.
    """
    columns = df.columns
    tiebreak_cols = [
        name for name in columns if name not in key_cols and name not in order_cols
    ]
    max_row = F.max(struct(*order_cols, *tiebreak_cols)).alias("_greatest")
    return (
        df.groupBy(*key_cols)
        .agg(max_row)
        .select(*key_cols, "_greatest.*")
        .select(*columns)
    )


def deduplicate_with_prefilter(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate like `deduplicate_by_key`, for tables that are cheap to scan and mostly unique.

    Key hashes are counted eagerly, and only duplicate candidates are shuffled. Candidates are
    compared by their actual keys, so hash collisions never affect the result.
    """
    if fits_broadcast(df):
        return deduplicate_by_key(df, key_cols, order_cols)
    candidates_df, unique_df = _split_duplicate_candidates(df, key_cols)
    return unique_df.unionByName(
        deduplicate_by_key(candidates_df, key_cols, order_cols)
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row `count`.

    Large inputs are prefiltered so that only hashes are shuffled for keys known to be unique.
    """
    keys_df = df.select(*key_cols)
    candidates_df = (
        keys_df
        if fits_broadcast(df)
        else _split_duplicate_candidates(keys_df, key_cols)[0]
    )
    return candidates_df.groupBy(*key_cols).count().filter("count > 1")


def _split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows whose key is guaranteed to be unique."""
    hashed_df = df.withColumn("_hash", xxhash64(*key_cols))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df, unique_df = (
        part.drop("_hash")
        for part in split_by_bloom_filter(hashed_df, duplicate_hashes, "_hash")
    )
    return candidates_df, unique_df


def summarize_key_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's row count (`copies`) and whether any non-key values differ (`conflicting`).

    Values are compared as structs, where null equals null and NaN equals NaN.
    """
    values = struct(*(quoted(name) for name in df.columns if name not in key_cols))
    return df.groupBy(*key_cols).agg(
        count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
