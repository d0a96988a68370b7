"""Live hourly revenue by channel and category, from a sales stream with duplicate and late rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from balcao.functions.dates import truncate_to_hour
from balcao.functions.money import amount
from balcao.incremental.following import Follower
from balcao.operators.changes import add_to_totals, build_insert_changes, net_change
from balcao.plans import gold, silver
from balcao.plans.tables import Tables
from balcao.sources.warehouse import Warehouse
from balcao.streaming.landing import LandingZone
from balcao.streaming.merges import upsert_latest_and_propagate

STREAMED_SALES = "live.vendas_recebidas"
HOURLY_REVENUE = "live.receita_por_hora"


class HourlyRevenue(Follower):
    """Maintains hourly totals. All metrics are additive, so deltas need only the change set."""

    key = ("inicio_hora", "canal_venda", "categoria")
    comment = "Sales, units and revenue by hour, channel and category."

    def __init__(self, warehouse: Warehouse, tables: Tables) -> None:
        input_versions = [tables.edition("produtos")]
        super().__init__(
            warehouse[STREAMED_SALES], warehouse[HOURLY_REVENUE], input_versions
        )
        self.catalogue = tables.catalogue

    def _deltas(self, changes_df: DataFrame) -> DataFrame:
        return (
            gold.join_product_attributes(changes_df, self.catalogue)
            .groupBy(
                truncate_to_hour("data_venda").alias("inicio_hora"),
                "canal_venda",
                "categoria",
            )
            .agg(
                net_change(lit(1)).alias("vendas"),
                net_change("quantidade").alias("itens_vendidos"),
                amount(net_change(silver.revenue())).alias("receita"),
            )
        )

    def build(self, source_df: DataFrame) -> DataFrame:
        return self._deltas(build_insert_changes(source_df))

    def adjust(self, changes_df: DataFrame) -> DataFrame:
        return add_to_totals(
            self.target.read(), self._deltas(changes_df), self.key, count="vendas"
        )


def follow_hourly_revenue(
    warehouse: Warehouse, landing: LandingZone, tables: Tables
) -> DataFrame:
    """Process pending sales and return the hourly revenue table.

    Duplicates count once, and a higher-precedence version of a sale replaces the previous
    version's contribution.
    """
    follower = HourlyRevenue(warehouse, tables)
    sales_df = silver.prepare_sale_versions(landing.read(warehouse.spark, "vendas"))
    return upsert_latest_and_propagate(
        warehouse, sales_df, follower, ["id_venda"], silver.SALE_PRECEDENCE
    )
