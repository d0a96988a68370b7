"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from balcao.files import FileSystemClient
from balcao.session import fits_broadcast

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Clients that created scratch folders in the current step, or None outside a step.
_current_step: ContextVar[list[FileSystemClient] | None] = ContextVar(
    "scratch_step", default=None
)


@contextmanager
def _step_scope(makers: list[FileSystemClient] | None) -> Iterator[None]:
    token = _current_step.set(makers)
    try:
        yield
    finally:
        _current_step.reset(token)


@contextmanager
def scratch_step() -> Iterator[None]:
    """Scope one step of a long-running job, deleting the scratch folders it created on exit.

    The step must persist its results elsewhere. Folders created by other threads are unaffected.
    """
    fs_clients: list[FileSystemClient] = []
    try:
        with _step_scope(fs_clients):
            yield
    finally:
        for fs in fs_clients:
            fs.remove_temporary_folders()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Exclude new scratch folders from the current step's cleanup so later steps can reuse them."""
    with _step_scope(None):
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder visible to all executors, scoped to the current step or the application.

    On a cluster, `spark.checkpoint.dir` must point to shared storage. It is optional only in local
    mode, where all tasks run on one machine.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if base_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    fs = FileSystemClient(spark, base_dir)
    if (fs_clients := _current_step.get()) is not None:
        fs_clients.append(fs)
    return fs.make_temporary_folder(base_dir)


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike an RDD checkpoint, Parquet gives later steps column pruning and accurate size statistics.
    Compression uses `codec`, or the session default if none is given.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_known_size(df: DataFrame) -> DataFrame:
    """Materialize `df` if its estimated size exceeds the broadcast threshold.

    Spark estimates an aggregate to be about as large as its input. Materializing exposes the actual
    file size, so a small result can be broadcast instead of shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df)
