"""Exactly-once ingestion of landing files into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    count_distinct,
    lit,
)

from balcao.sources.exports import CONTROL_COLUMNS
from balcao.sources.warehouse import Warehouse
from balcao.streaming.landing import LandingZone, append_once, process_available_batches


def append_deliveries(
    warehouse: Warehouse, landing: LandingZone, export_name: str = "vendas_lotes"
) -> DataFrame:
    """Append new files to `bronze.<export_name>` unchanged, and return the full table.

    Invalid and duplicate rows are retained. Control columns that the loader did not populate
    default to the file's name and modification time.
    """
    table = warehouse[f"bronze.{export_name}"]
    modified_at = convert_timezone(None, lit("UTC"), "_metadata.file_modification_time")
    control_exprs = {
        "arquivo_origem": coalesce("arquivo_origem", "_metadata.file_name"),
        "ingerido_em": coalesce("ingerido_em", modified_at),
    }
    raw_df = landing.read(warehouse.spark, export_name)
    bronze_df = raw_df.withColumns(control_exprs).withColumnsRenamed(CONTROL_COLUMNS)
    process_available_batches(
        bronze_df, warehouse, table.name, partial(append_once, table)
    )
    return table.read()


def summarize_ingested_files(bronze_df: DataFrame) -> DataFrame:
    """Return the row count, distinct sale count and latest sale time for each ingested file."""
    file_columns = [
        col(control_column).alias(name)
        for name, control_column in CONTROL_COLUMNS.items()
    ]
    return bronze_df.groupBy(*file_columns).agg(
        count("*").alias("linhas"),
        count_distinct("id_venda").alias("vendas_distintas"),
        F.max("data_venda").alias("ultima_venda"),
    )
