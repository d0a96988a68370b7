"""Filters for the three dashboards. An empty selection matches all rows."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from balcao.functions.dates import in_period
from balcao.functions.labels import matches_selection, relabel
from balcao.operators.frames import create_literal_df, union_all
from balcao.plans.tables import Source, Tables
from balcao.policy import Period
from balcao.vocabulary import CHANNELS, PRICE_CLASSES


def channel_label() -> Column:
    """Return the display label of the sales channel, aliased as `canal`."""
    return relabel("canal_venda", CHANNELS).alias("canal")


def class_label() -> Column:
    """Return the display label of the price class, aliased as `classificacao`."""
    return relabel("classificacao_preco", PRICE_CLASSES).alias("classificacao")


def _labels_to_codes(values: Collection[str], labels: Mapping[str, str]) -> list[str]:
    """Map display labels back to stored codes to allow predicate pushdown."""
    codes = {label: code for code, label in labels.items()}
    return [codes.get(value, value) for value in values]


@dataclass(frozen=True)
class SalesFilter:
    """Filter on period and sales channel. Channels can be given as labels or codes."""

    period: Period | None = None
    channels: Collection[str] = ()

    @property
    def condition(self) -> Column:
        channel_filter = matches_selection(
            "canal_venda", _labels_to_codes(self.channels, CHANNELS)
        )
        return in_period("data", self.period) & channel_filter


@dataclass(frozen=True)
class CustomerFilter:
    """Filter on segment and region. A customer must match both."""

    segments: Collection[str] = ()
    regions: Collection[str] = ()

    @property
    def condition(self) -> Column:
        return matches_selection("segmento_cliente", self.segments) & matches_selection(
            "regiao", self.regions
        )


@dataclass(frozen=True)
class PriceFilter:
    """Filter on category and price class. Classes can be given as labels or codes."""

    categories: Collection[str] = ()
    classes: Collection[str] = ()

    @property
    def condition(self) -> Column:
        class_filter = matches_selection(
            "classificacao_preco", _labels_to_codes(self.classes, PRICE_CLASSES)
        )
        return matches_selection("categoria", self.categories) & class_filter


Filter = SalesFilter | CustomerFilter | PriceFilter
ALL_SALES = SalesFilter()
ALL_CUSTOMERS = CustomerFilter()
ALL_PRICES = PriceFilter()


def explode_selections(df: DataFrame, selections: Mapping[str, Filter]) -> DataFrame:
    """Emit each row once per named selection (`selecao`) it matches, in a single scan."""
    conditions = {name: selection.condition for name, selection in selections.items()}
    matched_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return (
        df.filter(reduce(or_, conditions.values()))
        .withColumn("selecao", explode(matched_names))
        .filter(isnotnull("selecao"))
    )


def with_empty_groups(df: DataFrame, column: str, groups: Collection[str]) -> DataFrame:
    """Add a null-filled placeholder row per group so that empty groups are still reported."""
    placeholders = create_literal_df(df.sparkSession, f"{column} string", zip(groups))
    return union_all([df, placeholders])


def explode_selections_with_empty(
    df: DataFrame, selections: Mapping[str, Filter]
) -> DataFrame:
    """Apply `explode_selections`, keeping a group even for selections that match no rows."""
    return with_empty_groups(explode_selections(df, selections), "selecao", selections)


def _choices(df: DataFrame, weight: Column, *filter_cols: Column | str) -> DataFrame:
    return df.select(weight.alias("linhas"), *filter_cols).unpivot(
        "linhas", None, "filtro", "valor"
    )


def dashboard_filter_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the available values of each filter, with a row count per value."""
    tables = Tables.of(spark, source)
    unit_weight = lit(1)
    segment = col("segmento_cliente").alias("segmento")
    value_dfs = [
        _choices(tables.time_channel, col("total_vendas"), channel_label()),
        _choices(tables.customer_totals, unit_weight, segment, "regiao"),
        _choices(tables.price_comparison, unit_weight, "categoria", class_label()),
    ]
    value_counts = (
        union_all(value_dfs)
        .groupBy("filtro", "valor")
        .agg(F.sum("linhas").alias("linhas"))
    )
    return value_counts.filter(isnotnull("valor"))
