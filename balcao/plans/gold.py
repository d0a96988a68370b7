"""Gold layer: aggregated and denormalized tables for reporting.

Sales are aggregated before being joined to a dimension, so a skewed key such as a best seller or a
walk-in account reaches the join as one row. For sale-level joins, `lookup` handles the skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from balcao.functions.labels import first_matching_label, assign_tier
from balcao.functions.money import mean_price, or_zero, per, percent_gap, total
from balcao.operators.joins import LookupJoin, lookup
from balcao.operators.ranking import SortOrder, RangeSortedFrame
from balcao.plans.silver import is_suspect, weekday_columns
from balcao.policy import Policy, SegmentLimits
from balcao.vocabulary import UNREGISTERED_LABELS

TIME_CHANNEL_KEY = ("data", "hora", "canal_venda")
PRODUCT_ATTRIBUTES = tuple(UNREGISTERED_LABELS)
CUSTOMER_ATTRIBUTES = ("nome_cliente", "estado", "regiao", "segmento_cliente")
LOWEST, MEAN, HIGHEST = (
    f"preco_{stat}_concorrentes" for stat in ("minimo", "medio", "maximo")
)


def order_by_revenue(*tie_breakers: str) -> SortOrder:
    """Return a sort order of revenue descending, then the tie-breaker columns."""
    return [desc("receita"), *tie_breakers]


def _sales_totals() -> list[Column]:
    return [
        count("*").alias("total_vendas"),
        F.sum("quantidade").alias("itens_vendidos"),
        total("receita").alias("receita"),
    ]


def time_channel(sales: DataFrame) -> DataFrame:
    """Aggregate sale count, units, revenue and distinct customers by date, hour and channel."""
    return (
        sales.groupBy(*TIME_CHANNEL_KEY)
        .agg(*_sales_totals(), count_distinct("id_cliente").alias("clientes_unicos"))
        .withColumns(weekday_columns("data"))
    )


def label_unregistered(df: DataFrame) -> DataFrame:
    """Fill null product attributes with default labels so filters and groupings keep the sales."""
    return df.fillna(UNREGISTERED_LABELS)


def sold_per_product(sales: DataFrame) -> DataFrame:
    """Aggregate sale count, units and revenue by product."""
    return sales.groupBy("id_produto").agg(*_sales_totals())


def product_totals(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return totals and attributes for every sold product, including unregistered ones."""
    totals = sold_per_product(sales)
    registered_products = catalogue.select(
        "id_produto", *PRODUCT_ATTRIBUTES, lit(True).alias("produto_cadastrado")
    )
    return (
        label_unregistered(totals.join(registered_products, "id_produto", "left"))
        .fillna({"produto_cadastrado": False})
        .withColumn("ticket_medio", per("receita", "total_vendas"))
    )


def rank_products(totals: DataFrame) -> DataFrame:
    """Rank products by revenue, overall and within their category, using a single sort."""
    sorted_totals = RangeSortedFrame.by(totals, order_by_revenue("id_produto"))
    return (
        sorted_totals.rank("ranking_receita")
        .rank("ranking_na_categoria", ["categoria"])
        .rows
    )


def customer_segment(limits: SegmentLimits) -> Column:
    """Assign a customer segment based on `receita`."""
    thresholds = {"VIP": limits.vip, "TOP_TIER": limits.top_tier}
    return assign_tier("receita", thresholds, "REGULAR", inclusive=True)


def customer_totals(
    sales: DataFrame, customers: DataFrame, policy: Policy
) -> DataFrame:
    """Add purchase totals and a segment to every customer, including those with no purchases."""
    purchases = sales.groupBy("id_cliente").agg(
        count("*").alias("total_compras"),
        total("receita").alias("receita"),
        F.min("data_venda").alias("primeira_compra"),
        F.max("data_venda").alias("ultima_compra"),
    )
    return (
        customers.join(purchases, "id_cliente", "left")
        .withColumns({name: or_zero(name) for name in ("total_compras", "receita")})
        .withColumn("ticket_medio", per("receita", "total_compras"))
        .withColumn("segmento_cliente", customer_segment(policy.segments))
    )


def rank_customers(totals: DataFrame) -> DataFrame:
    """Rank all customers by revenue."""
    return (
        RangeSortedFrame.by(totals, order_by_revenue("id_cliente"))
        .rank("ranking_receita")
        .rows
    )


def join_product_attributes(
    sales: DataFrame,
    products: DataFrame,
    profile: DataFrame | None = None,
    join: LookupJoin = lookup,
) -> DataFrame:
    """Join product attributes to sales, filling nulls with labels. See `lookup` for `profile`."""
    attributes = products.select("id_produto", *PRODUCT_ATTRIBUTES)
    joined = join(
        sales, attributes, "id_produto", spread_by=["id_venda"], profile=profile
    )
    return label_unregistered(joined)


def join_customer_attributes(
    sales: DataFrame,
    segments: DataFrame,
    profile: DataFrame | None = None,
    join: LookupJoin = lookup,
) -> DataFrame:
    """Join customer attributes to sales, leaving them null for unknown customers."""
    attributes = segments.select("id_cliente", *CUSTOMER_ATTRIBUTES)
    return join(
        sales, attributes, "id_cliente", spread_by=["id_venda"], profile=profile
    )


def price_class(price_col: str, min_col: str, mean_col: str, max_col: str) -> Column:
    """Classify our price against competitors. Min and max checks take precedence over the mean."""
    our_price = col(price_col)
    cases = [
        (our_price > col(max_col), "MAIS_CARO_QUE_TODOS"),
        (our_price < col(min_col), "MAIS_BARATO_QUE_TODOS"),
        (our_price > col(mean_col), "ACIMA_DA_MEDIA"),
        (our_price < col(mean_col), "ABAIXO_DA_MEDIA"),
    ]
    return first_matching_label(cases, "NA_MEDIA")


def market_aggregates() -> list[Column]:
    """Return aggregate expressions over a product's current competitor quotes."""
    return [
        F.min("preco_concorrente").alias(LOWEST),
        mean_price("preco_concorrente").alias(MEAN),
        F.max("preco_concorrente").alias(HIGHEST),
        count("nome_concorrente").alias("total_concorrentes"),
    ]


def price_comparison(
    catalogue: DataFrame, quotes: DataFrame, policy: Policy
) -> DataFrame:
    """Compare our price with competitor prices for every registered product that has a quote."""
    last_collected_at = F.max("data_coleta").alias("ultima_coleta")
    market_stats = quotes.groupBy("id_produto").agg(
        *market_aggregates(), last_collected_at
    )
    our_prices = catalogue.selectExpr(
        "id_produto", "nome_produto", "categoria", "marca", "preco_atual AS nosso_preco"
    )
    return our_prices.join(market_stats, "id_produto").withColumns(
        {
            "diferenca_pct_vs_media": percent_gap("nosso_preco", MEAN),
            "diferenca_pct_vs_minimo": percent_gap("nosso_preco", LOWEST),
            "classificacao_preco": price_class("nosso_preco", LOWEST, MEAN, HIGHEST),
            "possui_preco_suspeito": is_suspect(LOWEST, "nosso_preco", policy),
        }
    )


def price_position(comparison: DataFrame, totals: DataFrame) -> DataFrame:
    """Join units sold and revenue from `totals` to the price comparison, defaulting to 0."""
    product_sales = totals.select("id_produto", "itens_vendidos", "receita")
    zero_if_unsold = {name: or_zero(name) for name in ("receita", "itens_vendidos")}
    return comparison.join(product_sales, "id_produto", "left").withColumns(
        zero_if_unsold
    )
