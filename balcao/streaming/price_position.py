"""Product price classes, updated incrementally from a stream of out-of-order competitor quotes."""

from pyspark.sql import DataFrame

from balcao.incremental.following import Follower
from balcao.operators.changes import build_replace_changes, filter_by_keys
from balcao.operators.joins import apply_bloom_filter
from balcao.plans import gold, silver
from balcao.plans.tables import Tables
from balcao.sources.layouts import Layout
from balcao.sources.warehouse import Warehouse
from balcao.streaming.landing import LandingZone
from balcao.streaming.merges import upsert_latest_and_propagate

LIVE_QUOTES = "live.preco_competidores"
LIVE_POSITION = "live.precos_competitividade"


class LivePricePosition(Follower):
    """Recomputes only the products whose quotes changed, using all of their current quotes."""

    key = ("id_produto",)
    layout = Layout(bucket_by="id_produto")
    comment = "Our price against the current competitor quotes, per product."

    def __init__(self, warehouse: Warehouse, tables: Tables) -> None:
        input_versions = [tables.edition("produtos")]
        super().__init__(
            warehouse[LIVE_QUOTES], warehouse[LIVE_POSITION], input_versions
        )
        self.tables = tables

    def _compare(self, catalogue_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
        return gold.price_comparison(
            catalogue_df, quotes_df, self.tables.policy
        ).select(
            "id_produto",
            "nosso_preco",
            "preco_medio_concorrentes",
            "preco_minimo_concorrentes",
            "preco_maximo_concorrentes",
            "total_concorrentes",
            "classificacao_preco",
            "possui_preco_suspeito",
            "ultima_coleta",
        )

    def build(self, source_df: DataFrame) -> DataFrame:
        return self._compare(self.tables.catalogue, source_df)

    def adjust(self, changes_df: DataFrame) -> DataFrame:
        stale_df = filter_by_keys(self.target.read(), changes_df, "id_produto")
        quotes_df = filter_by_keys(self.source.read(), changes_df, "id_produto")
        products_df = apply_bloom_filter(
            self.tables.catalogue, changes_df, "id_produto"
        )
        return build_replace_changes(stale_df, self._compare(products_df, quotes_df))


def follow_price_position(
    warehouse: Warehouse, landing: LandingZone, tables: Tables
) -> DataFrame:
    """Process pending quotes and return price positions. Superseded late quotes are ignored."""
    follower = LivePricePosition(warehouse, tables)
    quotes_df = silver.prepare_quote_versions(
        landing.read(warehouse.spark, "preco_competidores")
    )
    return upsert_latest_and_propagate(
        warehouse, quotes_df, follower, silver.QUOTE_KEY, silver.QUOTE_PRECEDENCE
    )
