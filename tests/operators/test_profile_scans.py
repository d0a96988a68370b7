import re

from balcao.operators.profiles import profile_columns
from tests.support.frames import collect_by_key, get_physical_plan


def test_each_profile_scan_reads_a_single_column(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(50).selectExpr("id", "IF(id < 9, 'A ', 'a') AS text").write.parquet(
        path
    )
    profile_df = profile_columns(spark.read.parquet(path))
    read_schemas = set(
        re.findall("ReadSchema: struct<(.*)>", get_physical_plan(profile_df))
    )
    assert read_schemas == {"id:bigint", "text:string"}
    stats = collect_by_key(
        profile_df, "coluna", "distintos", "maior_frequencia", "distintos_normalizados"
    )
    assert stats == {"id": (50, 1, None), "text": (2, 41, 1)}
