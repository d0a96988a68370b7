"""Idempotent streaming upserts into keyed tables. Replaying a batch changes no rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from balcao.incremental.following import Follower, settle
from balcao.incremental.products import (
    LIVE_PRODUCTS,
    live_products,
    merge_products,
    start_live_products,
)
from balcao.incremental.sales import LIVE_SALES, merge_sales, start_live_sales
from balcao.incremental.time_channel import LiveTimeChannelTable
from balcao.operators.changes import get_newer_versions, build_upsert_changes
from balcao.operators.dedupe import deduplicate_by_key
from balcao.plans.tables import Tables
from balcao.sources.layouts import Layout
from balcao.sources.warehouse import Warehouse
from balcao.streaming.landing import LandingZone, process_available_batches


def upsert_latest_and_propagate(
    warehouse: Warehouse,
    stream_df: DataFrame,
    follower: Follower,
    key: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Upsert the highest-precedence row per key into the follower's source, and refresh its target.

    Returns the target table once all pending files have been processed.
    """
    source_table = follower.source

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if version := source_table.current():
            source_table.apply(
                build_upsert_changes(
                    get_newer_versions(
                        source_table.read(version), batch_df, key, precedence
                    )
                )
            )
        else:
            initial_df = deduplicate_by_key(batch_df, key, precedence)
            source_table.replace(initial_df, key=key, layout=Layout(bucket_by=key[0]))
        follower.catch_up()

    process_available_batches(stream_df, warehouse, follower.target.name, process_batch)
    settle(source_table, follower)
    return follower.target.read()


def merge_sales_and_propagate(
    warehouse: Warehouse, landing: LandingZone, tables: Tables, follower: Follower
) -> DataFrame:
    """Merge pending files into the live sales table, and return the refreshed downstream table.

    Live sales are initialized from the export in `tables`, and reinitialized whenever it changes.
    """
    start_live_sales(warehouse, tables)
    follower.catch_up()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_sales(warehouse, batch_df)
        follower.catch_up()

    process_available_batches(
        landing.read(warehouse.spark, "vendas_lotes"),
        warehouse,
        follower.target.name,
        process_batch,
    )
    settle(warehouse[LIVE_SALES], follower)
    return follower.target.read()


def follow_time_channel(
    warehouse: Warehouse, landing: LandingZone, tables: Tables
) -> DataFrame:
    """Process pending sales files and return sales aggregated by date, hour and channel."""
    return merge_sales_and_propagate(
        warehouse, landing, tables, LiveTimeChannelTable(warehouse)
    )


def follow_catalogue(
    warehouse: Warehouse, landing: LandingZone, tables: Tables
) -> DataFrame:
    """Process pending product files and return the live catalogue."""
    start_live_products(warehouse, tables)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_products(warehouse, batch_df, tables.policy)

    process_available_batches(
        landing.read(warehouse.spark, "produtos_lotes"),
        warehouse,
        LIVE_PRODUCTS,
        process_batch,
    )
    settle(warehouse[LIVE_PRODUCTS])
    return live_products(warehouse)
