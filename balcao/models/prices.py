"""Pricing models: competitor price ratios, price elasticity and quote anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from balcao.functions.money import fraction
from balcao.functions.text import null_safe_key
from balcao.operators.joins import lookup
from balcao.operators.quantiles import compute_lower_medians, compute_approx_percentiles
from balcao.plans.silver import QUOTE_KEY
from balcao.plans.tables import Source, Tables, open_job
from balcao.scratch import materialize
from balcao.sources.warehouse import Warehouse

PRICE_BANDS_TABLE = "models.faixas_de_preco"

# Dispersion below this value is treated as zero.
_MAD_EPSILON = 1e-9
# Scale factor and outlier threshold for Iglewicz and Hoaglin's modified z-score.
_MODIFIED_Z_SCALE = 0.6745
_OUTLIER_THRESHOLD = 3.5


def _compute_price_ratios(tables: Tables) -> DataFrame:
    """Return quotes for catalogue products with the ratio of their price to ours as `razao`."""
    matched_quotes = tables.priced_quotes.filter(isnotnull("preco_atual"))
    ratio = fraction("preco_concorrente", "preco_atual").alias("razao")
    return matched_quotes.select(*QUOTE_KEY, "categoria", ratio, "preco_suspeito")


def competitor_ratio_quantiles(
    spark: SparkSession,
    source: Source,
    points: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute price ratio percentiles per competitor, for reviewing the suspect price threshold."""
    return compute_approx_percentiles(
        _compute_price_ratios(Tables.of(spark, source)).filter(
            isnotnull("nome_concorrente")
        ),
        "nome_concorrente",
        "razao",
        points,
        precos=count("*"),
        suspeitos=count_if("preco_suspeito"),
    )


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of log quantity on log(unit price / list price) per category.

    A slope of -0.5 means that a 1% discount increases units per sale by about 0.5%.
    """
    tables = Tables.of(spark, source)
    sales = lookup(
        tables.sale_lines,
        tables.catalogue.select("id_produto", "categoria", "preco_atual"),
        "id_produto",
        "inner",
        spread_by=["id_venda"],
        profile=tables.sale_profile,
    )
    observations = sales.select(
        "categoria",
        ln(fraction("preco_unitario", "preco_atual")).alias("x"),
        ln("quantidade").alias("y"),
    )
    has_price_variation = F.max("x") - F.min("x") >= _MAD_EPSILON
    return observations.groupBy("categoria").agg(
        count("*").alias("vendas"),
        when(has_price_variation, regr_slope("y", "x")).alias("elasticidade"),
        when(has_price_variation, regr_intercept("y", "x")).alias("intercepto"),
    )


def _join_band_stats(quotes: DataFrame, band_stats: DataFrame) -> DataFrame:
    return lookup(quotes, band_stats, "grupo", "inner", spread_by=QUOTE_KEY)


def _compute_price_bands(quotes: DataFrame) -> DataFrame:
    """Compute each category's median ratio (`centro`) and median absolute deviation (`dispersao`)."""
    medians = compute_lower_medians(quotes, "grupo", "razao", QUOTE_KEY)
    centers = materialize(medians.withColumnRenamed("median", "centro"))
    abs_deviation = F.abs(col("razao") - col("centro"))
    deviations = _join_band_stats(quotes, centers).withColumn("distance", abs_deviation)
    median_deviations = compute_lower_medians(
        deviations, "grupo", "distance", QUOTE_KEY
    )
    categories = quotes.select("grupo", "categoria").distinct()
    bands = categories.join(centers, "grupo").join(median_deviations, "grupo")
    return bands.select("categoria", "centro", col("median").alias("dispersao"))


def price_anomaly_scores(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each quote's modified z-score against its category's price band.

    A band is the median price ratio and its median absolute deviation (MAD), and is stored for
    reuse. Unlike the fixed suspect price threshold, it also flags quotes that are far too high.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    group_key = null_safe_key("categoria").alias("grupo")
    quotes = materialize(_compute_price_ratios(tables).select("*", group_key))
    bands_table = warehouse[PRICE_BANDS_TABLE].replace(
        _compute_price_bands(quotes),
        comment="The normal ratio of quotes to our price, per category.",
    )
    mad = when(col("dispersao") >= _MAD_EPSILON, col("dispersao"))
    z_score = _MODIFIED_Z_SCALE * (col("razao") - col("centro")) / mad
    return _join_band_stats(
        quotes, bands_table.read().select(group_key, "centro", "dispersao")
    ).select(
        *QUOTE_KEY,
        "categoria",
        "razao",
        "centro",
        "dispersao",
        z_score.alias("escore"),
        coalesce(F.abs(z_score) > _OUTLIER_THRESHOLD, lit(False)).alias("anomalo"),
        "preco_suspeito",
    )
