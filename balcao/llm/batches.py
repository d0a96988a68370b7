"""Utilities for passing rows to Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of_size(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches to about `size` bytes within this context. Rows are never split.

    By default Spark sends batches of up to 64 MB, and each task holds several copies off-heap.
    If the session already sets a limit, it is left unchanged.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_BATCH_BYTES_KEY, size)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_BATCH_BYTES_KEY)


def apply_text_udf(
    func: Callable[[str], object], return_type: str, text: Column
) -> Column:
    """Apply `func` to each value of `text` with an Arrow UDF. `text` must not contain nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return arrow_udf(apply, return_type)(text)


def slice_batches(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Batches:
    """Slice batches so that `column` holds about `size` bytes or list items in each slice.

    Rows are never split, so a slice's last row may take it over the limit.
    """
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        start_offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[
            :-1
        ]
        for start, stop in iter_run_bounds(start_offsets // size):
            yield batch.slice(start, stop - start)


def slice_batches_evenly(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Batches:
    """Rebatch to about `size` bytes like `slice_batches`, ignoring input batch boundaries."""

    def iter_indexed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + lengths_to_offsets(
                pc.binary_length(batch[column]).fill_null(0).to_numpy()
            )
            batch_indices = offsets[:-1] // size
            total_bytes = offsets[-1]
            for start, stop in iter_run_bounds(batch_indices):
                yield batch_indices[start], batch.slice(start, stop - start)

    for _, group in groupby(iter_indexed_slices(), lambda pair: pair[0]):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) indices of each run of equal values."""
    if len(values):
        boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
        yield from zip([0, *boundaries], [*boundaries, len(values)])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
