"""Streaming file sources for landing folders, and idempotent micro-batch sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from balcao.operators.frames import create_literal_df
from balcao.scratch import scratch_step
from balcao.sources.exports import SCHEMAS
from balcao.sources.warehouse import Table, Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """A directory into which fully written Parquet files, or directories of them, are moved.

    Attributes:
        folder: Path of the landing directory.
        bytes_per_batch: Process a backlog in micro-batches of about this size instead of all at
            once. Files are never split across batches.
    """

    folder: str
    bytes_per_batch: int | None = None

    def read(self, spark: SparkSession, export_name: str) -> DataFrame:
        """Read the files as a stream, using the schema declared for `export_name`."""
        reader = spark.readStream.schema(SCHEMAS[export_name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.parquet(self.folder, recursiveFileLookup=True)


def process_available_batches(
    stream_df: DataFrame, warehouse: Warehouse, table_name: str, handler: BatchHandler
) -> None:
    """Pass each available micro-batch and its ID to `handler`, which writes to `table_name`.

    The checkpoint is stored in the warehouse, and an interrupted batch is replayed on restart. If
    no file has ever arrived, an empty batch with ID -1 creates the table. Materialized data is
    cleaned up after each batch, so a long backlog needs no more scratch space than one batch.
    """
    handler = scratch_step()(handler)
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .trigger(availableNow=True)
        .start(checkpointLocation=warehouse.path("checkpoints", table_name))
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse[table_name].current():
        handler(create_literal_df(warehouse.spark, stream_df.schema.toDDL(), []), -1)


def append_once(table: Table, rows: DataFrame, batch: int) -> None:
    """Append a batch idempotently, skipping it if its ID is already committed.

    Raises:
        RuntimeError: The batch ID is below the last committed one, meaning the checkpoint was lost.
    """
    version = table.current()
    if version is None or version.notes["batch"] < batch:
        table.append(rows, {"batch": batch})
    elif version.notes["batch"] > batch:
        raise RuntimeError(
            f"the checkpoint of {table.name} is behind the table; restore it"
        )
