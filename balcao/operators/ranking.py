"""Ranks, running sums and top-N queries.

End every sort order with a unique tiebreaker column to keep results deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from balcao.functions.columns import ColumnOrName
from balcao.operators.joins import join_on_key
from balcao.scratch import materialize
from balcao.session import get_shuffle_partitions

SortOrder = Sequence[ColumnOrName]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def row_number_over(order_by: SortOrder, within: Sequence[str] = ()) -> Column:
    """Build a window expression that numbers the rows of a summary table from 1.

    Each group is sorted in a single task, so this suits hours, regions or categories. Use
    `RangeSortedFrame` to rank full tables.
    """
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top `n` rows, numbered in `rank_col`. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number_over(order_by))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered in `rank_col`.

    Spark limits each group to `n` rows per task before the shuffle, regardless of group size, as
    long as `n` is within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    return df.withColumn(rank_col, row_number_over(order_by, group_cols)).filter(
        col(rank_col) <= n
    )


@dataclass(frozen=True)
class RangeSortedFrame:
    """A sorted DataFrame that supports ranks and running sums without a single-partition window.

    Rows are range-partitioned and sorted. Each row's result is its partition-local result plus the
    total of all preceding partitions, so only those totals are combined in one task. Ties in the
    leading sort column are distributed across partitions like any other rows.

        sorted_frame = RangeSortedFrame.by(products, [F.desc("revenue"), "id"])
        sorted_frame.rank("overall").rank("on_shelf", within=["shelf"]).rows
    """

    _sliced: DataFrame
    _extended: DataFrame

    @classmethod
    def by(cls, df: DataFrame, order_by: SortOrder) -> RangeSortedFrame:
        """Sort `df` eagerly and materialize it so the sampled partition bounds stay fixed."""
        position_cols = {
            "_slice": spark_partition_id(),
            "_row": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
        }
        sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
        return cls(sorted_df, sorted_df)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._extended.drop("_slice", "_row")

    def rank(self, rank_col: str, within: Sequence[str] = ()) -> RangeSortedFrame:
        """Number the rows from 1, overall or within each group, without ties or gaps."""
        local_rank = (
            row_number_over(["_row"], ["_slice", *within])
            if within
            else col("_row") + 1
        )
        frame = self._slice_per_task() if within else self
        return frame._add(
            lit(1), within, {rank_col: (col("_before") + local_rank).cast("int")}
        )

    def running_sum(
        self, value_col: str, sum_col: str, total: str | None = None
    ) -> RangeSortedFrame:
        """Add an inclusive running sum of `value_col`, which must be non-null.

        If given, `total` names an additional column for the grand total.
        """
        window = (
            Window.partitionBy("_slice").orderBy("_row").rowsBetween(*_CUMULATIVE_FRAME)
        )
        new_cols = {sum_col: col("_before") + F.sum(value_col).over(window)}
        if total:
            new_cols[total] = col("_total")
        return self._slice_per_task()._add(col(value_col), (), new_cols)

    def _slice_per_task(self) -> RangeSortedFrame:
        """Repartition by ID for a window over `_slice`, as hash collisions would skew the tasks."""
        num_partitions = get_shuffle_partitions(self._sliced.sparkSession)
        return RangeSortedFrame(
            self._sliced, self._extended.repartitionById(num_partitions, "_slice")
        )

    def _add(
        self, value: Column, within: Sequence[str], new_cols: dict[str, Column]
    ) -> RangeSortedFrame:
        """Add columns that may reference per-group sums of `value`.

        `_before` is the sum over preceding partitions, and `_total` is the sum over all of them.
        """
        partition_sums = self._sliced.groupBy("_slice", *within).agg(
            F.sum(value).alias("_sum")
        )
        window = Window.partitionBy(*within)
        offsets = partition_sums.select(
            "_slice",
            *within,
            (F.sum("_sum").over(window.orderBy("_slice")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(window).alias("_total"),
        )
        if not within:
            # Safe to broadcast: one row per shuffle partition, regardless of table size.
            offsets = broadcast(offsets)
        joined = join_on_key(self._extended, offsets, ["_slice", *within], "inner")
        return RangeSortedFrame(
            self._sliced, joined.withColumns(new_cols).drop("_before", "_total")
        )
