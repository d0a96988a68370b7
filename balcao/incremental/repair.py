"""Backfill sale flags after late product registrations or changes to product creation dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from balcao.incremental.current import catalogue_tables
from balcao.incremental.products import DELIVERY_PRECEDENCE, merge_product_deliveries
from balcao.jobs.refresh import TableRefresher, stage_with_schema
from balcao.operators.changes import SIGN_COLUMN, with_old_row, build_upsert_changes
from balcao.operators.joins import apply_bloom_filter, lookup
from balcao.plans import silver
from balcao.plans.declarations import GOLD_TABLES, PRODUCTS, SALES, SILVER_TABLES
from balcao.plans.tables import Source, Tables, open_job
from balcao.scratch import materialize
from balcao.sources.warehouse import Table, Warehouse


def get_redated_products(tables: Tables) -> DataFrame:
    """Return the latest `data_criacao` for products added or given a new date by any delivery.

    Products that reverted to their exported date are included, as a repair may have run in between.
    """
    versions_df = silver.prepare_product_versions(
        tables.raw("produtos_lotes"), "ingerido_em"
    )
    date_struct = struct("data_criacao")
    latest_dates_df = versions_df.groupBy("id_produto").agg(
        F.max(struct(*DELIVERY_PRECEDENCE))["data_criacao"].alias("data_criacao"),
        (F.min(date_struct) == F.max(date_struct)).alias("steady"),
    )
    exported_df = tables.built_on({}).catalogue.select(
        "id_produto", date_struct.alias("exported")
    )
    is_unchanged = col("steady") & date_struct.eqNullSafe(col("exported"))
    changed_df = latest_dates_df.join(exported_df, "id_produto", "left").filter(
        ~is_unchanged
    )
    return changed_df.select("id_produto", "data_criacao")


def repair_sale_flags(sales: Table, redated_df: DataFrame) -> DataFrame:
    """Update the stored sale flags for the products in `redated_df` and return the change set.

    Products are never deleted, so no other sales can be affected. A Bloom filter prunes those
    sales at scan time.
    """
    redated_df = materialize(redated_df)
    candidates_df = materialize(
        apply_bloom_filter(sales.read(), redated_df, "id_produto")
    )
    is_before_creation = silver.sold_before_creation()
    joined_df = lookup(
        candidates_df, redated_df, "id_produto", "inner", spread_by=SALES.key
    )
    stale_df = joined_df.filter(
        ~col("produto_cadastrado")
        | (col("venda_antes_do_cadastro") != is_before_creation)
    )
    flags = {
        "produto_cadastrado": lit(True),
        "venda_antes_do_cadastro": is_before_creation,
    }
    return sales.latest_changes(
        sales.apply(build_upsert_changes(with_old_row(stale_df).withColumns(flags)))
    )


def _refresh_dependents(warehouse: Warehouse, tables: Tables) -> None:
    """Publish the updated catalogue and rebuild gold tables that depend on it or on the flags."""
    merge_product_deliveries(warehouse.spark, tables, warehouse, increments=1)
    dependents = [
        table
        for table in GOLD_TABLES
        if PRODUCTS.name in table.needs
        and all(warehouse[name].current() for name in (table.name, *table.needs))
    ]
    TableRefresher(warehouse, tables).build_all(
        [*catalogue_tables(warehouse), *dependents]
    )


def late_registration_repair(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the flags in `silver.vendas` after catalogue deliveries, and list what changed.

    In a warehouse that has all silver tables, those that rest on the catalogue follow.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    sales = warehouse[SALES.name]
    if not sales.current():
        sales.publish(stage_with_schema(warehouse, SALES, tables.sales))
    changes_df = repair_sale_flags(sales, get_redated_products(tables))
    if all(warehouse[table.name].current() for table in SILVER_TABLES):
        _refresh_dependents(warehouse, tables)
    return changes_df.groupBy("id_venda", "id_produto", "data_venda", "receita").agg(
        min_by("produto_cadastrado", SIGN_COLUMN).alias("cadastrado_original"),
        min_by("venda_antes_do_cadastro", SIGN_COLUMN).alias("antes_original"),
        max_by("produto_cadastrado", SIGN_COLUMN).alias("produto_cadastrado"),
        max_by("venda_antes_do_cadastro", SIGN_COLUMN).alias("venda_antes_do_cadastro"),
    )
