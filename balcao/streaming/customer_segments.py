"""Customer revenue and segments, updated incrementally from streamed sales and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, when, xxhash64

from balcao.functions.labels import first_matching_label, position_in
from balcao.functions.money import amount
from balcao.incremental.following import Follower
from balcao.incremental.sales import LIVE_SALES
from balcao.operators.changes import (
    SIGN_COLUMN,
    build_insert_changes,
    net_change,
    with_old_row,
    build_upsert_changes,
    filter_by_keys,
)
from balcao.plans import gold
from balcao.plans.tables import Tables
from balcao.scratch import materialize
from balcao.sources.layouts import Layout
from balcao.sources.warehouse import Warehouse
from balcao.streaming.landing import LandingZone
from balcao.streaming.merges import merge_sales_and_propagate
from balcao.vocabulary import SEGMENTS

LIVE_SEGMENTS = "live.clientes_segmentacao"
PURCHASE_TIMES = "live.horarios_de_compra"

# Salt each customer's purchases across this many shards so large accounts do not skew a bucket.
_NUM_SHARDS = 64


def _shard_key(salt: Column) -> Column:
    return xxhash64("id_cliente", salt.cast("int")).alias("gaveta")


class PurchaseTimes(Follower):
    """A narrow changelog for looking up a few customers' purchase times without a shuffle."""

    layout = Layout(bucket_by="gaveta")
    comment = "One row for each purchase time that was entered (+1) or withdrawn (-1)."

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse[LIVE_SALES], warehouse[PURCHASE_TIMES])

    def build(self, source_df: DataFrame) -> DataFrame:
        return self.adjust(build_insert_changes(source_df))

    def adjust(self, changes_df: DataFrame) -> DataFrame:
        shard_key = _shard_key(pmod(xxhash64("data_venda"), lit(_NUM_SHARDS)))
        return changes_df.select(shard_key, "id_cliente", "data_venda", SIGN_COLUMN)

    def latest_of(self, customers_df: DataFrame) -> DataFrame:
        """Return the latest purchase time, as `found`, for each given customer with purchases."""
        salted_df = customers_df.withColumn(
            "number", explode(lit(list(range(_NUM_SHARDS))))
        )
        return (
            filter_by_keys(
                self.target.read(),
                salted_df.select(_shard_key(col("number"))),
                "gaveta",
            )
            .groupBy("gaveta", "id_cliente", "data_venda")
            .agg(F.sum(SIGN_COLUMN).alias("purchases"))
            .filter("purchases > 0")
            .groupBy("id_cliente")
            .agg(F.max("data_venda").alias("found"))
        )


def _segment_movement() -> Column:
    current_rank = position_in("segmento_cliente", SEGMENTS)
    initial_rank = position_in("segmento_inicial", SEGMENTS)
    return first_matching_label(
        [
            (current_rank < initial_rank, "SUBIU"),
            (current_rank > initial_rank, "DESCEU"),
        ],
        "IGUAL",
    )


def _apply_changes(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the customers affected by the changed sales, with updated totals.

    `lost_latest` flags those whose `ultima_compra` may come from a retracted sale.
    """
    deltas_by_time_df = changes_df.groupBy("id_cliente", "data_venda").agg(
        net_change(lit(1)).alias("sales"), net_change("receita").alias("revenue")
    )
    deltas_df = deltas_by_time_df.groupBy("id_cliente").agg(
        F.sum("sales").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.max(when(col("sales") > 0, col("data_venda"))).alias("newest"),
        F.max(when(col("sales") < 0, col("data_venda"))).alias("newest_withdrawn"),
    )
    affected_df = with_old_row(filter_by_keys(current_df, changes_df, "id_cliente"))
    latest_purchase = greatest("ultima_compra", "newest")
    return affected_df.join(deltas_df, "id_cliente").withColumns(
        {
            "total_compras": col("total_compras") + col("sales"),
            "receita": amount(col("receita") + col("revenue")),
            "ultima_compra": latest_purchase,
            "lost_latest": latest_purchase == col("newest_withdrawn"),
        }
    )


class LiveSegments(Follower):
    """Maintains customer segments, updating only the customers whose sales changed."""

    key = ("id_cliente",)
    layout = Layout(bucket_by="id_cliente")
    comment = "Every customer's current revenue and segment, beside the segment they started in."

    def __init__(self, warehouse: Warehouse, tables: Tables) -> None:
        input_versions = [tables.edition("clientes")]
        super().__init__(
            warehouse[LIVE_SALES], warehouse[LIVE_SEGMENTS], input_versions
        )
        self.tables = tables
        self.times = PurchaseTimes(warehouse)

    def build(self, source_df: DataFrame) -> DataFrame:
        """Build the full table. Initial segments come from gold, regardless of later merges."""
        initial_segments_df = self.tables.customer_totals.selectExpr(
            "id_cliente", "segmento_cliente AS segmento_inicial"
        )
        return gold.customer_totals(
            source_df, initial_segments_df, self.tables.policy
        ).select(
            "id_cliente",
            "total_compras",
            "receita",
            "ultima_compra",
            "segmento_inicial",
            "segmento_cliente",
            _segment_movement().alias("movimento"),
        )

    def adjust(self, changes_df: DataFrame) -> DataFrame:
        affected_df = materialize(_apply_changes(self.target.read(), changes_df))
        latest_times_df = self.times.latest_of(
            affected_df.filter("lost_latest").select("id_cliente")
        )
        latest_purchase = when(col("lost_latest"), col("found")).otherwise(
            col("ultima_compra")
        )
        return build_upsert_changes(
            affected_df.join(latest_times_df, "id_cliente", "left")
            .withColumn("ultima_compra", latest_purchase)
            .withColumn(
                "segmento_cliente", gold.customer_segment(self.tables.policy.segments)
            )
            .withColumn("movimento", _segment_movement())
        )

    def catch_up(self) -> None:
        self.times.catch_up()
        super().catch_up()


def follow_customer_segments(
    warehouse: Warehouse, landing: LandingZone, tables: Tables
) -> DataFrame:
    """Process pending sales files and return all customers with their segment movement."""
    return merge_sales_and_propagate(
        warehouse, landing, tables, LiveSegments(warehouse, tables)
    )
