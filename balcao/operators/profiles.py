"""Data profiling with exact statistics, computed separately for each column."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    lower,
    struct,
    timestamp_add,
    to_json,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from balcao.functions.columns import quoted
from balcao.functions.money import or_zero
from balcao.operators.frames import union_all

# Values map to these columns by type. `spelling` encodes values the others cannot hold exactly.
_VALUE_COLUMN_TYPES = {
    "text": "string",
    "number": "double",
    "time": "timestamp_ntz",
    "spelling": "string",
}


def _typed_value_columns(field: StructField) -> dict[str, Column]:
    """Return the typed value columns for a field, with its primary type first."""
    value = col(quoted(field.name))
    match field.dataType:
        case StringType():
            return {"text": value}
        case DoubleType() | FloatType():
            return {"number": value}
        case NumericType():
            return {"number": value, "spelling": value}
        case TimestampNTZType():
            return {"time": value}
        case TimestampType():
            epoch = lit("1970-01-01").cast("timestamp_ntz")
            return {"time": timestamp_add("MICROSECOND", unix_micros(value), epoch)}
        case _:
            return {"spelling": when(value.isNotNull(), to_json(array(value)))}


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    """Compute statistics for one column. For string columns, they are split across two rows.

    All NaNs count as one value, as do 0.0 and -0.0.
    """
    typed_cols = _typed_value_columns(field)
    values = df.select(
        *(
            value.cast(_VALUE_COLUMN_TYPES[name]).alias(name)
            for name, value in typed_cols.items()
        )
    )
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in _VALUE_COLUMN_TYPES.items()
        if name not in typed_cols
    }
    value_counts = values.groupBy(*typed_cols).count().withColumns(null_cols)

    count = col("count")
    number = col("number")
    col_name = lit(field.name).alias("coluna")
    is_not_null = greatest(*map(isnotnull, _VALUE_COLUMN_TYPES))
    is_finite = F.abs(number) < math.inf
    most_frequent = F.min(when(is_not_null, struct((-count).alias("lack"), "text")))
    non_finite_count = when(
        lit("number" in typed_cols), or_zero(F.sum(when(~is_finite, count)))
    )
    stats = value_counts.agg(
        col_name,
        or_zero(F.sum(count)).alias("linhas"),
        or_zero(F.sum(when(~is_not_null, count))).alias("nulos"),
        count_if(is_not_null).alias("distintos"),
        or_zero(-most_frequent["lack"]).alias("maior_frequencia"),
        most_frequent["text"].alias("texto_mais_comum"),
        lit(None).cast("bigint").alias("distintos_normalizados"),
        non_finite_count.alias("nao_finitos"),
        F.min(when(is_finite, number)).alias("minimo"),
        F.max(when(is_finite, number)).alias("maximo"),
        F.min("time").alias("primeiro"),
        F.max("time").alias("ultimo"),
    )
    if "text" not in typed_cols:
        return stats
    normalized_distinct = count_distinct(lower(trim("text"))).alias(
        "distintos_normalizados"
    )
    return union_all([stats, values.agg(col_name, normalized_distinct)])


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, raw and normalized cardinality, mode and range.

    Values are pre-aggregated before the shuffle, so a frequent value causes no skew. Each column
    is scanned separately, so a task holds the raw values of only one column, and `df` should be
    backed by columnar files. Statistics that do not apply to a column's type are null.
    """
    stats = union_all(_profile_column(df, field) for field in df.schema)
    return stats.groupBy("coluna").agg(
        *(F.max(name).alias(name) for name in stats.columns[1:])
    )
