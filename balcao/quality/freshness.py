"""Freshness checks: whether each load contains newer sales, and how many rows arrive late.

Loads may arrive out of order, partially, more than once, or as a single growing table. A narrow
tracking table stores the sale timestamp of every received row, and results are recomputed from the
earliest load that gained rows, so they match a single run over all received data. A newer export
advances the watermark for loads assessed after it and leaves earlier results unchanged.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    when,
    xxhash64,
)

from balcao.functions.dates import utc_literal
from balcao.incremental.deliveries import unrecorded
from balcao.operators.checks import check_status
from balcao.operators.expectations import all_rules_pass, filter_valid
from balcao.operators.frames import create_literal_df, union_all
from balcao.operators.joins import lookup
from balcao.plans.rules import SALE_RULES
from balcao.plans.tables import Source, Tables, open_job
from balcao.scratch import with_known_size
from balcao.sources.warehouse import TableProperties, Warehouse

FRESHNESS = "metrics.frescor"
RECEIVED_TIMES = "metrics.horarios_recebidos"


def _extract_sale_times(deliveries_df: DataFrame) -> DataFrame:
    """Select each row's ingestion time, row hash (`linha`) and `data_venda` (null if invalid)."""
    sale_time = when(all_rules_pass(SALE_RULES), col("data_venda"))
    row_hash = xxhash64(*sorted(deliveries_df.columns))
    return deliveries_df.select(
        "ingerido_em", row_hash.alias("linha"), sale_time.alias("data_venda")
    )


def _load_checksum() -> Column:
    """Return an aggregate checksum that changes whenever a row is added to a load."""
    return F.sum(col("linha").cast("decimal(28,0)")).alias("assinatura")


def assess_loads(sale_times_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return one row per load with its late row count and whether it advanced the watermark.

    `baseline_df` holds the sale timestamps (`data_venda`) seen before these loads.
    """
    max_sale_time = F.max("data_venda").alias("ultima_venda")
    # The baseline has a null ingestion time, so it sorts first.
    loads_df = union_all(
        [
            baseline_df.agg(max_sale_time),
            sale_times_df.groupBy("ingerido_em").agg(max_sale_time),
        ]
    )
    prior_loads = Window.orderBy("ingerido_em").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = with_known_size(
        loads_df.withColumn("marca_anterior", F.max("ultima_venda").over(prior_loads))
    )

    watermark = col("marca_anterior")
    has_advanced = coalesce(col("ultima_venda") > watermark, isnotnull("ultima_venda"))
    return (
        lookup(
            sale_times_df, watermarks_df, "ingerido_em", "inner", spread_by=["linha"]
        )
        .groupBy("ingerido_em")
        .agg(
            count("data_venda").alias("linhas"),
            max_sale_time,
            F.max(watermark).alias("marca_anterior"),
            count_if(col("data_venda") <= watermark).alias("atrasadas"),
            _load_checksum(),
        )
        .withColumn("status", check_status(has_advanced))
    )


def _get_export_watermark(
    tables: Tables, stored_properties: TableProperties
) -> TableProperties:
    """Return the latest sale timestamp across all exports so far, scanning each only once."""
    export_version = tables.edition("vendas")
    if stored_properties.get("edition") == export_version:
        return stored_properties
    (max_sale_time,) = (
        filter_valid(tables.raw("vendas"), SALE_RULES).agg(F.max("data_venda")).first()
    )
    timestamps = filter(
        None,
        [max_sale_time and max_sale_time.isoformat(), stored_properties.get("newest")],
    )
    return {"edition": export_version, "newest": max(timestamps, default=None)}


def _find_first_unassessed_load(
    sale_times_df: DataFrame, assessed_df: DataFrame
) -> datetime | None:
    """Return the ingestion time of the earliest load that is new or whose checksum changed."""
    checksums_df = sale_times_df.groupBy("ingerido_em").agg(_load_checksum())
    return (
        checksums_df.join(assessed_df, checksums_df.columns, "left_anti")
        .agg(F.min("ingerido_em"))
        .first()[0]
    )


def delivery_freshness(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the freshness of data delivered since the last run and return results for all loads.

    Only valid rows are counted. The results and the watermark are stored in `metrics.frescor`.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    freshness_table = warehouse[FRESHNESS]
    received_table = warehouse[RECEIVED_TIMES]
    sale_times_df = _extract_sale_times(tables.raw("vendas_lotes"))
    version = freshness_table.current()
    since = (
        _find_first_unassessed_load(sale_times_df, freshness_table.read(version))
        if version
        else datetime.min
    )
    if since is not None:
        is_pending = col("ingerido_em") >= utc_literal(since)
        received_table.append(
            unrecorded(sale_times_df.filter(is_pending), received_table)
        )

        properties = _get_export_watermark(tables, version.notes if version else {})
        unchanged_dfs = (
            [freshness_table.read(version).filter(~is_pending)] if version else []
        )
        baseline_dfs = [
            create_literal_df(
                spark, "data_venda timestamp_ntz", [[properties["newest"]]]
            )
        ]
        baseline_dfs += [
            df.selectExpr("ultima_venda AS data_venda") for df in unchanged_dfs
        ]
        assessed_df = assess_loads(
            received_table.read().filter(is_pending), union_all(baseline_dfs)
        )
        freshness_table.replace(
            union_all([*unchanged_dfs, assessed_df]),
            comment="One row per load.",
            notes=properties,
        )
    return freshness_table.read().drop("assinatura")
