"""Incremental aggregation of new, late-arriving and corrected sales by date, hour and channel.

Distinct customer counts cannot be updated from the changed sales alone, so an intermediate visits
table aggregates sales per customer, hour and channel. An hour's distinct customer count changes
only when a visit is inserted or deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from balcao.functions.money import amount
from balcao.incremental.deliveries import in_increments
from balcao.incremental.following import Follower, settle
from balcao.incremental.sales import LIVE_SALES, merge_sales, start_live_sales
from balcao.operators.changes import add_to_totals, build_insert_changes, net_change
from balcao.operators.schemas import conform_to_schema
from balcao.plans import silver
from balcao.plans.declarations import SALES_BY_TIME_CHANNEL
from balcao.plans.tables import Source, open_job
from balcao.sources.layouts import Layout
from balcao.sources.warehouse import Warehouse

LIVE_VISITS_TABLE = "live.visitas"
LIVE_TIME_CHANNEL_TABLE = "live.vendas_temporais"


class VisitsTable(Follower):
    """Visit totals, bucketed by visit to shuffle only incoming rows and avoid customer skew."""

    key = ("visita", *SALES_BY_TIME_CHANNEL.key)
    layout = Layout(bucket_by="visita")
    comment = "Sales, units and revenue of each customer in each hour and channel."

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse[LIVE_SALES], warehouse[LIVE_VISITS_TABLE])

    def _deltas(self, changes_df: DataFrame) -> DataFrame:
        visit_key = concat_ws(" ", *SALES_BY_TIME_CHANNEL.key, "id_cliente").alias(
            "visita"
        )
        return (
            changes_df.withColumns(silver.calendar_columns())
            .groupBy(visit_key, *SALES_BY_TIME_CHANNEL.key)
            .agg(
                net_change(lit(1)).alias("total_vendas"),
                net_change("quantidade").alias("itens_vendidos"),
                amount(net_change("receita")).alias("receita"),
            )
        )

    def build(self, df: DataFrame) -> DataFrame:
        return self._deltas(build_insert_changes(df))

    def adjust(self, changes_df: DataFrame) -> DataFrame:
        return add_to_totals(
            self.target.read(), self._deltas(changes_df), self.key, "total_vendas"
        )


class LiveTimeChannelTable(Follower):
    """Hourly totals per channel. Only rows affected by changed visits are updated."""

    key = SALES_BY_TIME_CHANNEL.key
    comment = SALES_BY_TIME_CHANNEL.comment

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(
            warehouse[LIVE_VISITS_TABLE], warehouse[LIVE_TIME_CHANNEL_TABLE]
        )
        self.visits = VisitsTable(warehouse)

    def _deltas(self, changes_df: DataFrame) -> DataFrame:
        sums = (
            net_change(c).alias(c)
            for c in ("total_vendas", "itens_vendidos", "receita")
        )
        hourly_df = changes_df.groupBy(*self.key).agg(
            net_change(lit(1)).alias("clientes_unicos"), *sums
        )
        return conform_to_schema(
            hourly_df.withColumns(silver.weekday_columns("data")),
            SALES_BY_TIME_CHANNEL.schema,
        )

    def build(self, df: DataFrame) -> DataFrame:
        return self._deltas(build_insert_changes(df))

    def adjust(self, changes_df: DataFrame) -> DataFrame:
        key = [*self.key, *silver.weekday_columns("data")]
        return add_to_totals(
            self.target.read(), self._deltas(changes_df), key, "total_vendas"
        )

    def catch_up(self) -> None:
        self.visits.catch_up()
        super().catch_up()


def incremental_time_channel_refresh(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    increments: int = 2,
) -> DataFrame:
    """Apply pending sales deliveries to the live time and channel table and return its contents."""
    tables, warehouse = open_job(spark, source, warehouse)
    hourly_table = LiveTimeChannelTable(warehouse)
    start_live_sales(warehouse, tables)
    hourly_table.catch_up()
    for batch in in_increments(tables.raw("vendas_lotes"), increments):
        merge_sales(warehouse, batch)
        hourly_table.catch_up()
    settle(warehouse[LIVE_SALES], hourly_table)
    return hourly_table.target.read()
