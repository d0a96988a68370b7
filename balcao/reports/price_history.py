"""Reports on the full history of competitor quotes, not just the latest quote per competitor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from balcao.functions.columns import explode_records
from balcao.functions.money import or_zero, percent_gap
from balcao.operators.as_of import as_of_join
from balcao.operators.joins import lookup
from balcao.plans import gold, silver
from balcao.plans.gold import HIGHEST, LOWEST, MEAN
from balcao.plans.silver import QUOTE_KEY
from balcao.plans.tables import Source, Tables
from balcao.scratch import materialize


def get_quote_history(tables: Tables) -> DataFrame:
    """Return all valid quotes with a competitor name and timestamp, flagging suspect prices.

    Quotes with the same key and timestamp are deduplicated by keeping the highest price.
    """
    raw_quotes = tables.raw("preco_competidores")
    quotes = (
        silver.prepare_quote_versions(raw_quotes)
        .groupBy(*QUOTE_KEY, "data_coleta")
        .agg(F.max("preco_concorrente").alias("preco_concorrente"))
        .dropna()
    )
    our_prices = tables.catalogue.select("id_produto", "preco_atual")
    is_suspect = silver.is_suspect("preco_concorrente", "preco_atual", tables.policy)
    joined = lookup(
        quotes, our_prices, "id_produto", spread_by=["data_coleta"], profile=raw_quotes
    )
    return joined.withColumn("preco_suspeito", is_suspect).drop("preco_atual")


def build_market_timeline(quotes: DataFrame) -> DataFrame:
    """Aggregate each product's competitor prices as of every `data_coleta`. Quotes never expire.

    The cost is the number of quotes times the number of competitors per product, which is small.
    """
    timestamps = quotes.select("id_produto", "data_coleta").distinct()
    competitors = quotes.select(*QUOTE_KEY).distinct()
    time_spine = lookup(
        timestamps, competitors, "id_produto", spread_by=["data_coleta"], profile=quotes
    )
    return (
        as_of_join(time_spine, quotes, QUOTE_KEY, "data_coleta", profile=quotes)
        .dropna(subset="preco_concorrente")
        .groupBy("id_produto", "data_coleta")
        .agg(
            *gold.market_aggregates(),
            bool_or("preco_suspeito").alias("possui_preco_suspeito"),
        )
    )


def market_price_at_sale_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sale's unit price with competitor prices as of the time of sale.

    A sale that predates its product's first quote has zero competitors and a null price class.
    """
    tables = Tables.of(spark, source)
    timeline = build_market_timeline(materialize(get_quote_history(tables)))
    market_prices = materialize(timeline.withColumnRenamed("data_coleta", "data_venda"))
    sales = tables.sale_lines.select(
        "id_venda", "id_produto", "data_venda", "preco_unitario"
    )
    price_class = gold.price_class("preco_unitario", LOWEST, MEAN, HIGHEST)
    return as_of_join(
        sales, market_prices, ["id_produto"], "data_venda", tables.sale_profile
    ).select(
        *sales.columns,
        or_zero("total_concorrentes").alias("total_concorrentes"),
        MEAN,
        LOWEST,
        HIGHEST,
        percent_gap("preco_unitario", MEAN).alias("diferenca_pct_vs_media"),
        when(isnotnull(MEAN), price_class).alias("classificacao_preco"),
        col("possui_preco_suspeito").eqNullSafe(True).alias("possui_preco_suspeito"),
    )


def _find_suspect_episodes(quotes: DataFrame) -> DataFrame:
    """Group consecutive suspect quotes into episodes, each ended by the next non-suspect quote.

    Each window partition holds one competitor's quotes for one product, one per timestamp.
    """
    window = Window.partitionBy(*QUOTE_KEY).orderBy("data_coleta")
    window_cols = {
        "episode": count_if(~col("preco_suspeito")).over(window),
        "previous_price": lag("preco_concorrente").over(window),
        "next_time": lead("data_coleta").over(window),
    }
    return (
        quotes.withColumns(window_cols)
        .filter("preco_suspeito")
        .groupBy(*QUOTE_KEY, "episode")
        .agg(
            F.min("data_coleta").alias("inicio"),
            F.max("data_coleta").alias("ultima_coleta"),
            count("*").alias("coletas"),
            F.min("preco_concorrente").alias("preco_minimo"),
            min_by("previous_price", "data_coleta").alias("preco_anterior"),
            max_by("next_time", "data_coleta").alias("normalizado_em"),
        )
        .drop("episode")
    )


def suspect_price_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each suspect price episode with its end time and number of concurrent episodes.

    A short episode shared by other competitors suggests a promotion; a long, isolated one suggests
    a collection error. Concurrent episodes are counted as of each episode's last quote, using a
    single running sum over the product's episode start and end events.
    """
    episodes = _find_suspect_episodes(get_quote_history(Tables.of(spark, source)))
    deltas = {"inicio": 1, "ultima_coleta": 0, "normalizado_em": -1}
    events = explode_records(
        {"time": time_col, "step": lit(delta)} for time_col, delta in deltas.items()
    )
    active_count = F.sum("step").over(Window.partitionBy("id_produto").orderBy("time"))
    return (
        episodes.select("*", events)
        .dropna(subset="time")
        .withColumn("outros_concorrentes", active_count - 1)
        .filter("step = 0")
        .drop("time", "step")
    )
