import pyarrow as pa
import pytest

from balcao.llm.batches import batches_of_size, slice_batches_evenly, slice_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("rows_at_once", [1, 3, 100])
def test_slice_batches_evenly_matches_slicing_a_single_batch(rows_at_once):
    table = pa.table(
        {"text": ["abc", None, "", "x" * 25, "de", "fghij", "k", "lmnopqr", "s"]}
    )
    actual = slice_batches_evenly(table.to_batches(rows_at_once), "text", 8)
    assert list(actual) == list(slice_batches(table.to_batches(), "text", 8))


def test_batch_size_config_is_restored_after_exception(spark):
    with pytest.raises(RuntimeError), batches_of_size(spark, 1000):
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
        raise RuntimeError
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_existing_session_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "2m")
    with batches_of_size(session, 1000):
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == "2m"
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "2m"
