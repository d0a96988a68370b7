"""Competitor price index, adjusted for differences in product assortment.

Log price is modeled as a product fixed effect plus a competitor fixed effect, estimated by
alternating demeaning. Products listed by the same set of competitors (a lineup) share the same
update, so quotes are aggregated by lineup once and the iterations run on those aggregates. A
product has one quote per competitor, which bounds the size of every window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    concat_ws,
    count,
    exp,
    lit,
    ln,
    xxhash64,
)

from balcao.operators.joins import lookup
from balcao.plans.tables import Source, Tables
from balcao.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def _aggregate_by_lineup(quotes: DataFrame) -> DataFrame:
    """Count products and sum product-demeaned log prices (`excess`) per lineup and competitor."""
    product_window = Window.partitionBy("id_produto")
    log_price = ln("preco_concorrente")
    # A 128-bit fingerprint identifies a set of competitors of any size.
    lineup_hashes = [
        bit_xor(xxhash64(lit(seed), "nome_concorrente")) for seed in (0, 1)
    ]
    demeaned_quotes = quotes.select(
        concat_ws(
            ":", *(hash_col.over(product_window) for hash_col in lineup_hashes)
        ).alias("lineup"),
        "nome_concorrente",
        (log_price - avg(log_price).over(product_window)).alias("excess"),
    )
    return demeaned_quotes.groupBy("lineup", "nome_concorrente").agg(
        count("*").alias("produtos"), F.sum("excess").alias("excess")
    )


def _update_effects(lineup_totals: DataFrame) -> DataFrame:
    """Compute each competitor's next `effect` from lineup totals joined to the current effects."""
    lineup_effect = avg("effect").over(Window.partitionBy("lineup"))
    return (
        lineup_totals.withColumn(
            "residual", col("excess") + col("produtos") * lineup_effect
        )
        .groupBy("nome_concorrente")
        .agg((F.sum("residual") / F.sum("produtos")).alias("effect"))
    )


def competitor_price_index(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Compute a price index per competitor from its non-suspect quotes.

    An index above 1 means the competitor is more expensive than the others.
    """
    quotes = Tables.of(spark, source).competitor_prices
    valid_quotes = quotes.filter("nome_concorrente IS NOT NULL AND NOT preco_suspeito")
    lineup_totals = materialize(_aggregate_by_lineup(valid_quotes))
    effects = _update_effects(lineup_totals.withColumn("effect", lit(0.0)))
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            effects = materialize(effects)
        effects = _update_effects(
            lookup(lineup_totals, effects, "nome_concorrente", spread_by=["lineup"])
        )

    product_counts = lineup_totals.groupBy("nome_concorrente").agg(
        F.sum("produtos").alias("produtos")
    )
    indices = effects.select("nome_concorrente", exp("effect").alias("indice"))
    return product_counts.join(indices, "nome_concorrente")
