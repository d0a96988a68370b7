"""Change sets: row retractions and insertions for a keyed table.

A change set has the table's columns plus `_sinal`: -1 retracts the old version of a row and +1
inserts the new one. An update has both rows, an insert only the +1 and a delete only the -1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from balcao.functions.columns import ColumnOrName, explode_records
from balcao.functions.money import or_zero
from balcao.operators.dedupe import deduplicate_by_key
from balcao.operators.joins import join_on_key

SIGN_COLUMN = "_sinal"
# Struct column holding the stored version of a row (its pre-image) alongside the new values.
OLD_ROW_COLUMN = "_old"


def net_change(value: ColumnOrName) -> Column:
    """Aggregate a change set into the net change to the table's sum of `value`."""
    return F.sum(col(SIGN_COLUMN) * or_zero(value))


def build_insert_changes(df: DataFrame) -> DataFrame:
    """Build a change set that inserts every row of `df`."""
    return df.withColumn(SIGN_COLUMN, lit(1))


def build_replace_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a change set that retracts `old_df` and inserts `new_df`."""
    return old_df.withColumn(SIGN_COLUMN, lit(-1)).unionByName(
        build_insert_changes(new_df)
    )


def with_old_row(stored_df: DataFrame) -> DataFrame:
    """Copy each row into `OLD_ROW_COLUMN` so it can be updated and passed to `build_upsert_changes`."""
    return stored_df.withColumn(OLD_ROW_COLUMN, struct("*"))


def build_upsert_changes(df: DataFrame) -> DataFrame:
    """Build a change set that inserts each row and retracts its `OLD_ROW_COLUMN`, if not null."""
    new_row = struct(*df.schema[OLD_ROW_COLUMN].dataType.names)
    changes = df.select(
        explode_records(
            [
                {"row": OLD_ROW_COLUMN, SIGN_COLUMN: lit(-1)},
                {"row": new_row, SIGN_COLUMN: lit(1)},
            ]
        )
    )
    return changes.filter(isnotnull("row")).select("row.*", SIGN_COLUMN)


def filter_by_keys(stored_df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return the stored rows whose `key_col` value appears in `keys_df`.

    Use this to filter a table before joining it to an incremental batch. Spark pushes the semi join
    down to each scan of the table, so a table bucketed by `key_col` is never shuffled.
    """
    return stored_df.join(keys_df.select(key_col), key_col, "left_semi").select(
        *stored_df.columns
    )


def get_newer_versions(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key, if it is new or supersedes the stored row.

    The stored row is included as `OLD_ROW_COLUMN`. Taking a maximum is commutative, associative and
    idempotent, so batches merged this way can be reordered, regrouped or replayed.

    Args:
        stored_df: The current table, with one row per key.
        incoming_df: Incoming versions, any number per key.
        key_cols: Columns that identify a row, as in `join_on_key`.
        order_cols: Columns that order the versions of a key, with nulls lowest.
    """
    latest_df = deduplicate_by_key(incoming_df, key_cols, order_cols)
    joined_df = _join_stored_rows(latest_df, stored_df, key_cols)
    is_newer = struct(*order_cols) > struct(
        *(f"{OLD_ROW_COLUMN}.{name}" for name in order_cols)
    )
    return joined_df.filter(isnull(OLD_ROW_COLUMN) | is_newer)


def add_to_totals(
    stored_df: DataFrame, deltas: DataFrame, key_cols: Sequence[str], count: str
) -> DataFrame:
    """Build a change set that adds `deltas` (one row per key) to a table of totals.

    A row is deleted when the column named by `count` drops to 0, as its group is then empty.
    """
    updated_totals = {
        name: (or_zero(f"{OLD_ROW_COLUMN}.{name}") + col(name)).cast(dtype)
        for name, dtype in stored_df.dtypes
        if name not in key_cols
    }
    return build_upsert_changes(
        _join_stored_rows(deltas, stored_df, key_cols).withColumns(updated_totals)
    ).filter(col(count) != 0)


def _join_stored_rows(
    df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the stored row with the same key as `OLD_ROW_COLUMN`, or null if there is no match."""
    matched_df = with_old_row(filter_by_keys(stored_df, df, key_cols[0]))
    return join_on_key(
        df, matched_df.select(*key_cols, OLD_ROW_COLUMN), key_cols, "left"
    )
