"""Data dictionary generated from stored table metadata, so it cannot drift from the tables."""

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.refresh import TableRefresher
from balcao.operators.frames import create_literal_df
from balcao.plans.declarations import GOLD_TABLES
from balcao.plans.tables import Source, Tables
from balcao.sources.warehouse import Warehouse

_DICTIONARY_SCHEMA = (
    "tabela string, coluna string, posicao int, tipo string, comentario string, "
    "comentario_tabela string"
)


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the published gold tables, with its data type and comments."""
    rows = []
    for table in GOLD_TABLES:
        version = warehouse[table.name].require()
        for position, field in enumerate(version.schema, 1):
            dtype = field.dataType.simpleString()
            comment = field.metadata.get("comment")
            rows.append(
                (
                    table.short_name,
                    field.name,
                    position,
                    dtype,
                    comment,
                    version.comment,
                )
            )
    return create_literal_df(warehouse.spark, _DICTIONARY_SCHEMA, rows)


def gold_data_dictionary(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the gold tables with their declared schemas and return their data dictionary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    TableRefresher(warehouse, Tables.of(spark, source)).build_all()
    return data_dictionary(warehouse)
