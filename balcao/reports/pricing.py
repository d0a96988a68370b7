"""Pricing dashboard reports, which compare our prices with competitor prices.

A suspect quote is more likely a collection error than a real discount. It is still included in the
metrics, but affected products are reported separately so prices can be confirmed before acting.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from balcao.functions.labels import position_in
from balcao.functions.money import mean_price, or_zero, percent_gap
from balcao.functions.text import concat_distinct
from balcao.operators.ranking import RangeSortedFrame, row_number_over, top_n
from balcao.plans.gold import order_by_revenue, price_class
from balcao.plans.tables import Source, Tables
from balcao.reports import measures
from balcao.reports.filters import (
    ALL_PRICES,
    PriceFilter,
    class_label,
    with_empty_groups,
)
from balcao.reports.measures import IS_CONFIRMED_MOST_EXPENSIVE, PER_MONITORED_PRODUCT
from balcao.vocabulary import CONFIRMED, PRICE_CLASSES, TO_CONFIRM, TOTAL

ABOVE_MARKET = "diferenca_pct_vs_media > 0"
MOST_EXPENSIVE = "classificacao_preco = 'MAIS_CARO_QUE_TODOS'"

_PRICES = ("nosso_preco", "preco_medio_concorrentes", "preco_minimo_concorrentes")


def confirmation_status() -> Column:
    """Return `TO_CONFIRM` if the product has a suspect quote, otherwise `CONFIRMED`."""
    return when(col("possui_preco_suspeito"), TO_CONFIRM).otherwise(CONFIRMED)


def _needs_confirmation() -> Column:
    return (
        when(col("possui_preco_suspeito"), "Sim")
        .otherwise("Não")
        .alias("preco_a_confirmar")
    )


def _gap_as_fraction(baseline: str) -> Column:
    gap = col(f"diferenca_pct_vs_{baseline}") * Decimal("0.01")
    return gap.cast("decimal(20,4)").alias(f"dif_vs_{baseline}")


def pricing_dataset(
    spark: SparkSession, source: Source, selection: PriceFilter = ALL_PRICES
) -> DataFrame:
    """Return the dashboard's product-level dataset, with display labels and KPI input columns."""
    products = Tables.of(spark, source).price_position.filter(selection.condition)
    is_confirmed_most_expensive = expr(IS_CONFIRMED_MOST_EXPENSIVE)
    return products.select(
        "id_produto",
        "nome_produto",
        "categoria",
        "marca",
        "classificacao_preco",
        class_label(),
        "possui_preco_suspeito",
        confirmation_status().alias("situacao_preco"),
        _needs_confirmation(),
        *_PRICES,
        "total_concorrentes",
        _gap_as_fraction("media"),
        _gap_as_fraction("minimo"),
        "receita",
        "itens_vendidos",
        when(is_confirmed_most_expensive, col("id_produto")).alias(
            "id_mais_caro_confirmado"
        ),
        when(is_confirmed_most_expensive, col("receita")).alias(
            "receita_mais_caro_confirmado"
        ),
        when(col("possui_preco_suspeito"), col("id_produto")).alias("id_suspeito"),
    )


def pricing_kpis(
    spark: SparkSession, source: Source, selection: PriceFilter = ALL_PRICES
) -> DataFrame:
    """Compute the pricing KPIs.

    These are the monitored and suspect product counts, the count and revenue of products confirmed
    as most expensive, and the mean gap to the market.
    """
    return PER_MONITORED_PRODUCT.evaluate(
        Tables.of(spark, source).price_position.filter(selection.condition),
        produtos=measures.PRODUCTS,
        mais_caros_confirmados=measures.CONFIRMED_MOST_EXPENSIVE,
        receita_mais_caros_confirmados=measures.CONFIRMED_MOST_EXPENSIVE_REVENUE,
        produtos_suspeitos=measures.SUSPECT_PRODUCTS,
        dif_media_mercado=measures.MARKET_GAP,
    )


def price_class_by_situation(
    spark: SparkSession, source: Source, selection: PriceFilter = ALL_PRICES
) -> DataFrame:
    """Count products by price class and confirmation status."""
    return PER_MONITORED_PRODUCT.evaluate(
        Tables.of(spark, source).price_comparison.filter(selection.condition),
        class_label(),
        confirmation_status().alias("situacao_preco"),
        position_in("classificacao_preco", PRICE_CLASSES).alias("ordem"),
        produtos=measures.PRODUCTS,
    )


def category_price_gap(
    spark: SparkSession, source: Source, selection: PriceFilter = ALL_PRICES
) -> DataFrame:
    """Rank categories by the mean market gap of their confirmed products."""
    categories = PER_MONITORED_PRODUCT.evaluate(
        Tables.of(spark, source).price_comparison.filter(selection.condition),
        "categoria",
        confirmados=measures.CONFIRMED_PRODUCTS,
        suspeitos=measures.SUSPECT_PRODUCTS,
        dif_confirmados=measures.CONFIRMED_MARKET_GAP,
        dif_todos=measures.MARKET_GAP,
    )
    return categories.withColumns(
        {
            "mais_cara": or_zero("dif_confirmados") > 0,
            "posicao": row_number_over(
                [desc_nulls_last("dif_confirmados"), asc_nulls_last("categoria")]
            ),
        }
    )


def price_action_list(
    spark: SparkSession, source: Source, selection: PriceFilter = ALL_PRICES
) -> DataFrame:
    """Return the products priced above all competitors, ranked by revenue."""
    products = Tables.of(spark, source).price_position.filter(selection.condition)
    most_expensive = products.filter(MOST_EXPENSIVE).select(
        "id_produto",
        "nome_produto",
        "categoria",
        "receita",
        *_PRICES,
        _gap_as_fraction("media"),
        _gap_as_fraction("minimo"),
        _needs_confirmation(),
    )
    ranked = RangeSortedFrame.by(
        most_expensive, order_by_revenue("nome_produto", "id_produto")
    ).rank("posicao")
    return ranked.rows.select("posicao", *most_expensive.columns)


def count_by_confirmation_status(products: DataFrame) -> DataFrame:
    """Aggregate product count, revenue and categories by confirmation status, plus a total row.

    The total row lists only the categories that have suspect products.
    """
    exploded = products.withColumn(
        "situacao", explode(array(confirmation_status(), lit(TOTAL)))
    )
    suspect_category = when(col("possui_preco_suspeito"), col("categoria"))
    suspect_categories = when(
        F.count(suspect_category) > 0, concat_distinct(suspect_category)
    ).otherwise("nenhum")
    total_label = when(
        col("situacao") == TOTAL, concat(lit("Suspeitos: "), suspect_categories)
    )
    return (
        with_empty_groups(exploded, "situacao", [TOTAL])
        .groupBy("situacao")
        .agg(
            PER_MONITORED_PRODUCT.express(measures.PRODUCTS).alias("produtos"),
            PER_MONITORED_PRODUCT.express(measures.REVENUE).alias("receita"),
            total_label.otherwise(concat_distinct("categoria")).alias("categorias"),
        )
    )


def above_market_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize products priced above the market mean by confirmation status, plus a total row."""
    return count_by_confirmation_status(
        Tables.of(spark, source).price_position.filter(ABOVE_MARKET)
    )


def suspect_price_review(spark: SparkSession, source: Source) -> DataFrame:
    """List products with suspect quotes, including competitors, last quote time and revenue."""
    tables = Tables.of(spark, source)
    is_suspect = col("preco_suspeito")
    quote_stats = tables.competitor_prices.groupBy("id_produto").agg(
        F.count("*").alias("precos"),
        count_if(is_suspect).alias("precos_suspeitos"),
        concat_distinct(when(is_suspect, col("nome_concorrente"))).alias(
            "concorrentes"
        ),
        F.max(when(is_suspect, col("data_coleta"))).alias("ultima_coleta"),
    )
    products = tables.price_position.filter("possui_preco_suspeito").select(
        "id_produto",
        "nome_produto",
        "categoria",
        "nosso_preco",
        "preco_minimo_concorrentes",
        "receita",
    )
    return products.join(quote_stats, "id_produto")


def top_sellers_above_market(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the products in the top `count` by revenue that are priced above the market mean.

    Ranking is applied before filtering; the reverse order would always return `count` products.
    """
    tables = Tables.of(spark, source)
    ranked = top_n(
        tables.product_totals, order_by_revenue("id_produto"), count, "ranking_receita"
    )
    top_sellers = ranked.select(
        "id_produto", "ranking_receita", "nome_produto", "receita"
    )
    above_market = tables.price_comparison.filter(ABOVE_MARKET).select(
        "id_produto",
        "nosso_preco",
        "preco_medio_concorrentes",
        "diferenca_pct_vs_media",
        "possui_preco_suspeito",
    )
    return top_sellers.join(above_market, "id_produto")


def price_class_without_suspects(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each product's price class without suspect quotes and flag any change."""
    quotes = Tables.of(spark, source).priced_quotes.filter(isnotnull("preco_atual"))
    confirmed_price = when(~col("preco_suspeito"), col("preco_concorrente"))
    market_prices = quotes.groupBy("id_produto", "preco_atual").agg(
        F.min("preco_concorrente").alias("lowest"),
        mean_price("preco_concorrente").alias("mean"),
        F.max("preco_concorrente").alias("highest"),
        F.count(confirmed_price).alias("precos_confirmados"),
        F.min(confirmed_price).alias("lowest_confirmed"),
        mean_price(confirmed_price).alias("preco_medio_confirmado"),
    )
    current_class = price_class("preco_atual", "lowest", "mean", "highest")
    # Suspect quotes are the lowest ones, so the maximum is confirmed whenever any quote is.
    confirmed_class = when(
        col("precos_confirmados") > 0,
        price_class(
            "preco_atual", "lowest_confirmed", "preco_medio_confirmado", "highest"
        ),
    )
    return market_prices.select(
        "id_produto",
        current_class.alias("classificacao_preco"),
        "precos_confirmados",
        "preco_medio_confirmado",
        percent_gap("preco_atual", "preco_medio_confirmado").alias(
            "diferenca_pct_confirmada"
        ),
        confirmed_class.alias("classificacao_confirmada"),
        (~current_class.eqNullSafe(confirmed_class)).alias("mudou"),
    )
