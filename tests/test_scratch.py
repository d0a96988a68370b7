from pathlib import Path
from unittest.mock import Mock

import pytest

from balcao import Tables
from balcao.concurrency import run_concurrently
from balcao.scratch import (
    lasting_scratch,
    materialize,
    create_scratch_folder,
    scratch_step,
)
from tests.support.frames import collect_multiset, get_physical_plan


def test_materialize_reads_back_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert collect_multiset(materialized_df) == collect_multiset(spark.range(5))
    assert "Range" not in get_physical_plan(materialized_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_materialize_uses_specified_compression_codec(spark):
    materialized_df = materialize(spark.range(5), "zstd")
    assert collect_multiset(materialized_df) == collect_multiset(spark.range(5))
    assert all(file.endswith(".zstd.parquet") for file in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_scratch_step_cleans_up_only_its_own_dirs_even_on_failure(spark):
    existing_dir = create_scratch_folder(spark)
    with pytest.raises(OSError, match="stopped"), scratch_step():
        step_dirs = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        with scratch_step():
            nested_step_dir = create_scratch_folder(spark)
            with lasting_scratch():
                retained_dir = create_scratch_folder(spark)
        assert (
            all(Path(step_dir).exists() for step_dir in step_dirs)
            and not Path(nested_step_dir).exists()
        )
        raise OSError("stopped")
    assert not any(Path(step_dir).exists() for step_dir in step_dirs)
    assert Path(existing_dir).exists() and Path(retained_dir).exists()


def test_tables_first_accessed_in_scratch_step_remain_readable_after_cleanup(
    spark_at_scale, samples
):
    tables = Tables.from_exports(spark_at_scale, str(samples / "sf0.001"))
    with scratch_step():
        row_count = tables.products.count()
    checkpoint_dir = spark_at_scale.conf.get("spark.checkpoint.dir")
    assert any(checkpoint_dir in file for file in tables.products.inputFiles())
    assert len(tables.products.collect()) == row_count
