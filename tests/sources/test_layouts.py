import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from balcao import Warehouse
from balcao.operators.changes import build_replace_changes
from balcao.sources.layouts import Layout
from tests.support.frames import collect_multiset, get_physical_plan


def days(spark):
    return spark.range(60).selectExpr(
        "id", "DATE '2026-01-01' + int(id % 3) AS day", "1 AS units"
    )


def test_partitioned_table_preserves_column_order_and_prunes_partitions(
    spark, warehouse
):
    layout = Layout(partition_by=["day"], sort_by=["id"])
    stored_df = warehouse["gold.days"].replace(days(spark), layout=layout).read()
    assert collect_multiset(stored_df) == collect_multiset(days(spark))
    assert len(stored_df.inputFiles()) == 3
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        stored_df.filter("day = DATE '2026-01-02'")
    )


@pytest.mark.parametrize(("files_per_task", "files"), [(3, 6), (2, 3)])
def test_partitioned_write_repartitions_only_above_file_limit(
    spark, warehouse, files_per_task, files
):
    layout = Layout(partition_by=["day"], files_per_task=files_per_task)
    stored_df = (
        warehouse["gold.days"].replace(days(spark).repartition(2), layout=layout).read()
    )
    assert collect_multiset(stored_df) == collect_multiset(days(spark))
    assert len(stored_df.inputFiles()) == files
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        stored_df.filter("day = DATE '2026-01-02'")
    )


def test_bucketed_layout_applies_to_small_tables(spark, warehouse):
    small_table = warehouse["live.days"].replace(
        days(spark), layout=Layout(bucket_by="id")
    )
    assert small_table.require().layout.buckets == 8
    small_table.append(days(spark))
    assert collect_multiset(small_table.read().groupBy("id").count(), "count") == {
        (2,): 60
    }


def test_incremental_join_does_not_shuffle_bucketed_table(spark_at_scale, tmp_path):
    df = days(spark_at_scale)
    table = Warehouse(spark_at_scale, str(tmp_path))["live.days"]
    table.replace(df, key=["id"], layout=Layout(bucket_by="id", sort_by=["day"]))
    table.apply(build_replace_changes(df.filter("id < 5"), df.filter("id < 3")))

    matched_df = table.read().join(spark_at_scale.range(10), "id", "left_semi")
    plan_above_scan, bucketed_marker, _ = get_physical_plan(matched_df).partition(
        "Bucketed: true"
    )
    assert bucketed_marker and "Exchange" not in plan_above_scan
    assert sorted(row_id for (row_id,) in collect_multiset(matched_df, "id")) == [
        0,
        1,
        2,
        5,
        6,
        7,
        8,
        9,
    ]
    assert spark_at_scale.catalog.listTables("default") == []


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(partition_by=["day"]), Layout(bucket_by="id")]
)
def test_tables_use_zstd_compression(spark, warehouse, layout):
    files = (
        warehouse["live.days"].replace(days(spark), layout=layout).read().inputFiles()
    )
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    }
    assert codecs == {"ZSTD"}


def test_write_cleans_up_shuffle_files_and_restores_spark_conf(spark, warehouse):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    table = warehouse["live.days"].replace(days(spark).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert spark.conf.getAll == initial_conf
    assert collect_multiset(table.read()) == collect_multiset(days(spark))


@pytest.mark.parametrize(("files_per_task", "files_per_bucket"), [(12, 2), (11, 1)])
def test_bucketed_write_scales_bucket_count_and_repartitions_only_above_file_limit(
    spark, warehouse, monkeypatch, files_per_task, files_per_bucket
):
    monkeypatch.setattr("balcao.session._TASK_BYTES", 800)
    df = spark.range(1200, numPartitions=2)
    initial_conf = spark.conf.getAll
    layout = Layout(bucket_by="id", files_per_task=files_per_task)
    table = warehouse["live.numbers"].replace(df, layout=layout)
    assert table.require().layout.buckets == 12
    assert len(table.read().inputFiles()) == 12 * files_per_bucket
    assert collect_multiset(table.read()) == collect_multiset(df)
    assert spark.conf.getAll == initial_conf
