"""Parquet partitioning, sorting and bucketing, to enable data skipping and avoid join shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from balcao.files import HIGH_COMPRESSION_CODEC
from balcao.functions.columns import quoted
from balcao.session import short_scans, get_shuffle_partitions, estimate_task_count

# Above this bucket count, the files per task and bucket are too small to justify skipping a shuffle.
DIRECT_BUCKETS = 256


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its files.

    Spark supports bucketed reads and writes only through its catalog.
    """
    table_name = f"balcao_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    Attributes:
        partition_by: Partition columns. Filters on them benefit from partition pruning.
        sort_by: Sort columns within each file. Filters on them can skip Parquet pages.
        bucket_by: Column or columns to hash-bucket by, so that a join on them shuffles only
            the other side.
        buckets: Number of buckets, set by `sized_for`; 0 means no bucketing.
        files_per_task: Maximum number of partitions or buckets for which every task writes its own
            file to each, avoiding a full shuffle. Counting the partitions requires an extra scan
            of the partition columns.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bucket_by: str | Sequence[str] | None = None
    buckets: int = 0
    files_per_task: int = 0

    @property
    def _bucket_columns(self) -> Sequence[str]:
        return [self.bucket_by] if isinstance(self.bucket_by, str) else self.bucket_by

    def sized_for(self, df: DataFrame) -> Layout:
        """Return a copy with one bucket per shuffle partition, or none if `bucket_by` is unset.

        If `files_per_task` is set, every task may write to every bucket, so the bucket count is
        estimated from the input size instead.
        """
        if not self.bucket_by:
            return replace(self, buckets=0)
        num_buckets = (
            estimate_task_count(df)
            if self.files_per_task
            else get_shuffle_partitions(df.sparkSession)
        )
        return replace(self, buckets=num_buckets)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket if the bucket count exceeds `files_per_task`.

        Spark does not repeat this shuffle when the result is written.
        """
        if self.buckets <= self.files_per_task:
            return df
        return df.repartition(self.buckets, *self._bucket_columns)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a new folder using this layout."""
        if self.buckets > self.files_per_task:
            self._write_buckets(self.gathered(df), folder)
            return
        if self.buckets:
            with short_scans(df.sparkSession):
                self._write_buckets(df, folder)
            return
        if self.partition_by and not self._has_few_partitions(df):
            # Rebalance to limit files per partition while splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(
            folder, compression=HIGH_COMPRESSION_CODEC
        )

    def _write_buckets(self, df: DataFrame, folder: str) -> None:
        writer = df.write.bucketBy(self.buckets, *self._bucket_columns)
        if self.sort_by:
            writer = writer.sortBy(*self.sort_by)
        with _temp_external_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=folder,
                compression=HIGH_COMPRESSION_CODEC,
            )

    def _has_few_partitions(self, df: DataFrame) -> bool:
        if not self.files_per_task:
            return False
        return df.select(*self.partition_by).distinct().count() <= self.files_per_task

    def read(
        self,
        spark: SparkSession,
        base_dir: str,
        folders: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Read the output of `write` from the given subfolders of `base_dir`.

        Partitioned layouts support only one folder. For bucketed layouts, one task reads the same
        bucket across all folders.
        """
        if self.buckets:
            bucket_cols = ", ".join(map(quoted, self._bucket_columns))
            with _temp_external_table(spark) as table_name:
                spark.sql(
                    f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                    f"CLUSTERED BY ({bucket_cols}) INTO {self.buckets:d} BUCKETS "
                    "LOCATION :folder",
                    {"folder": f"{base_dir}/{{{','.join(folders)}}}"},
                )
                return spark.table(table_name)
        df = spark.read.schema(schema).parquet(
            *(f"{base_dir}/{folder}" for folder in folders)
        )
        # Spark puts partition columns last and drops their comments, so reapply the schema.
        return df.to(schema) if self.partition_by else df


DEFAULT_LAYOUT = Layout()
