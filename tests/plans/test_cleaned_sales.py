import pyarrow.parquet as pq

from balcao import Tables
from tests.support.frames import collect_multiset


def test_cleaned_sales_are_materialized_unchanged_with_zstd_compression(
    spark, awkward_exports
):
    tables = Tables.from_exports(spark, awkward_exports)
    cleaned_df = tables.with_sales_cleaned().sales
    assert collect_multiset(cleaned_df) == collect_multiset(tables.sales)
    footers = map(pq.read_metadata, cleaned_df.inputFiles())
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
