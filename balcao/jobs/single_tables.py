"""Rebuild a single silver or gold table and return the written rows.

If the source is a warehouse, the table is built from its stored upstream tables. If it is a folder
of exports, the upstream tables are computed on the fly and only the target table is written.
"""

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.refresh import TableRefresher, raise_if_stopped
from balcao.plans import declarations
from balcao.plans.declarations import Declaration
from balcao.plans.tables import Source, open_job
from balcao.sources.warehouse import Warehouse


def rebuild_table(
    table: Declaration,
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a full refresh of `table`.

    Raises:
        InvalidRowsError: In strict mode, if a silver table's source violates a fail rule.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    upstream_dfs = {name: tables.stored(name) for name in table.needs}
    result = TableRefresher(warehouse, tables, strict).build(table, upstream_dfs)
    raise_if_stopped({table.name: result})
    return warehouse[table.name].read(result.version)


def silver_products(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the product catalogue with price tiers, flagging names that mention another brand."""
    return rebuild_table(declarations.PRODUCTS, spark, source, warehouse, strict)


def silver_customers(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the customer table with display names, state names and regions."""
    return rebuild_table(declarations.CUSTOMERS, spark, source, warehouse, strict)


def silver_competitor_prices(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the latest price per competitor and product, flagging suspiciously low prices."""
    return rebuild_table(
        declarations.COMPETITOR_PRICES, spark, source, warehouse, strict
    )


def silver_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild sales, one row each, with exact revenue, calendar columns and catalogue issue flags."""
    return rebuild_table(declarations.SALES, spark, source, warehouse, strict)


def gold_time_channel(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the totals of sales, units, revenue and distinct buyers by date, hour and channel."""
    return rebuild_table(declarations.SALES_BY_TIME_CHANNEL, spark, source, warehouse)


def gold_product_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the totals for each product sold, ranked overall and within its category."""
    return rebuild_table(declarations.PRODUCT_SALES, spark, source, warehouse)


def gold_customer_segments(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild purchase totals, segment and rank for every customer, including non-buyers."""
    return rebuild_table(declarations.CUSTOMER_SEGMENTS, spark, source, warehouse)


def gold_sales_wide(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild sales denormalised with product, customer and segment, in a date-based layout."""
    return rebuild_table(declarations.SALES_WIDE, spark, source, warehouse)


def gold_price_position(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the competitor price comparison for each monitored product, with its revenue."""
    return rebuild_table(declarations.PRICE_POSITION, spark, source, warehouse)


def gold_quality_scoreboard(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild affected row counts and revenue for the seven tolerated data quality issues."""
    return rebuild_table(declarations.QUALITY_SCOREBOARD, spark, source, warehouse)
