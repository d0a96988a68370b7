import pytest

from balcao import Warehouse
from balcao.jobs.refresh import stage_with_schema
from balcao.plans.declarations import SALES_WIDE
from tests.support.frames import create_df


def publish(spark, warehouse_dir, environment, df):
    warehouse = Warehouse(spark, str(warehouse_dir), environment)
    warehouse[SALES_WIDE.name].publish(stage_with_schema(warehouse, SALES_WIDE, df))
    return f"{environment}_{SALES_WIDE.name}"


def test_other_session_sees_only_published_versions_of_queried_environment(
    spark, tmp_path
):
    reader_session = spark.newSession()
    dev_table, other_table = (
        Warehouse(spark, str(tmp_path), env)["gold.n"] for env in ("dev", "other")
    )
    for row_count in (3, 6):
        dev_table.replace(spark.range(row_count))
        dev_table.stage(spark.range(7))
        other_table.replace(spark.range(8))
        Warehouse.scratch(spark)["gold.n"].replace(spark.range(9))
        assert (
            reader_session.sql("SELECT count(*) FROM dev_gold.n").first()[0]
            == row_count
        )
    with pytest.raises(ValueError, match="replaced whole"):
        dev_table.append(spark.range(1))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = create_df(spark, SALES_WIDE.schema.toDDL(), [])
    view_name = publish(spark, tmp_path, "idle", empty_df)
    assert (
        spark.table(view_name).dtypes == empty_df.dtypes
        and spark.table(view_name).isEmpty()
    )
