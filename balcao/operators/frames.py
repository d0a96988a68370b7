"""Helpers for creating, combining and fingerprinting DataFrames."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    from_json,
    inline,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fingerprint(df: DataFrame) -> str:
    """Compute an order-independent checksum in one scan, without shuffling the input rows."""
    row_count, checksum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(28,0)"))
    ).first()
    return f"{row_count}:{checksum}"


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small metadata DataFrame whose rows are embedded in the query plan.

    `createDataFrame` would start Python workers and hide the small size from the optimizer.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    parsed = from_json(lit(json.dumps(records, default=str)), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_date_range(
    spark: SparkSession, start: date, end: date, date_col: str
) -> DataFrame:
    """Return one row per date from `start` to `end`, inclusive, in `date_col`."""
    dates = explode(sequence(lit(start), lit(end)))
    return spark.range(1, numPartitions=1).select(dates.alias(date_col))
