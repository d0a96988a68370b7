"""Cross-dimensional reports on products, customers and prices, with exact distinct buyer counts.

Sales are pre-aggregated by buyer and grouping key. Counting those rows gives the distinct buyers,
and the customer table is joined to the aggregates instead of to every sale.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    greatest,
    isnotnull,
    lit,
)

from balcao.functions.columns import explode_records
from balcao.functions.money import total
from balcao.operators.frames import union_all
from balcao.operators.joins import lookup
from balcao.operators.measures import Grain, Measure
from balcao.operators.ranking import row_number_over, top_n_per_group
from balcao.plans.gold import order_by_revenue
from balcao.plans.tables import Source, Tables
from balcao.reports.measures import (
    BUYERS,
    PER_CUSTOMER,
    PER_SALE,
    PRODUCTS,
    REVENUE,
    SALES,
    TICKET,
    UNITS,
)
from balcao.scratch import materialize

SALE_DIMENSIONS = ("canal_venda", "categoria", "marca", "faixa_preco")
CUSTOMER_DIMENSIONS = ("estado", "regiao", "segmento_cliente")

_ADDITIVE_MEASURES = {"vendas": SALES, "itens_vendidos": UNITS, "receita": REVENUE}
_ROLLUP_AGGREGATES = {
    "sales": "sum(vendas)",
    "units": "sum(itens_vendidos)",
    "revenue": "sum(receita)",
}
_PER_BUYER = Grain("buyer in a cell", {**_ROLLUP_AGGREGATES, "buyers": "count(*)"})
# Each customer belongs to one region, so buyer counts are additive across regions.
_PER_REGION = Grain(
    "region in a cell", {**_ROLLUP_AGGREGATES, "buyers": "sum(clientes)"}
)


def _buyers_with_region(tables: Tables, *group_keys: str) -> DataFrame:
    """Aggregate sales by buyer and `group_keys`, then join each buyer's region."""
    buyers = PER_SALE.evaluate(
        tables.sales_with_product, "id_cliente", *group_keys, **_ADDITIVE_MEASURES
    )
    return buyers.join(
        tables.customer_regions.select("id_cliente", "regiao"), "id_cliente", "left"
    )


def region_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales metrics by region and category. Unknown buyers have a null region."""
    return _PER_BUYER.evaluate(
        _buyers_with_region(Tables.of(spark, source), "categoria"),
        "regiao",
        "categoria",
        vendas=SALES,
        receita=REVENUE,
        ticket_medio=TICKET,
        clientes=BUYERS,
    )


def _unpivot_dimensions(
    df: DataFrame, id_columns: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    return df.unpivot(id_columns, dimensions, "dimensao", "valor").filter(
        isnotnull("valor")
    )


def _add_distinct_buyers(
    groups: DataFrame, sales: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add an exact distinct buyer count, `clientes`, to a `groups` small enough to broadcast.

    Each group is one bit in a bitmap, so a task holds just one row per buyer for every 64 groups.
    """
    group_index = row_number_over(group_keys) - 1
    bitmask = call_function("shiftleft", lit(1).cast("long"), group_index % 64)
    indexed_groups = materialize(
        groups.withColumns({"_word": floor(group_index / 64), "_bit": bitmask})
    )
    group_masks = broadcast(indexed_groups.select(*group_keys, "_word", "_bit"))
    buyers = (
        sales.join(group_masks, list(group_keys))
        .groupBy("id_cliente", "_word")
        .agg(bit_or("_bit").alias("_bought"))
        .join(group_masks, "_word")
        .filter(col("_bought").bitwiseAND(col("_bit")) != 0)
    )
    counts = _PER_BUYER.evaluate(buyers, *group_keys, clientes=BUYERS)
    return counts.join(broadcast(indexed_groups), list(group_keys)).drop(
        "_word", "_bit"
    )


def best_sellers_by_dimension(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Rank the top channels, categories, brands, tiers, states, regions and segments by revenue."""
    tables = Tables.of(spark, source)
    group_keys = ("dimensao", "valor")
    metrics = {"receita": REVENUE, "vendas": SALES, "ticket_medio": TICKET}

    def select_top_values(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, ["dimensao"], order_by_revenue("valor"), count, "posicao"
        )

    sales = _unpivot_dimensions(
        tables.sales_with_product, ["id_cliente", "receita"], SALE_DIMENSIONS
    )
    buyers = _unpivot_dimensions(
        tables.customer_totals.filter("total_compras > 0"),
        ["total_compras", "receita"],
        CUSTOMER_DIMENSIONS,
    )
    rankings = [
        _add_distinct_buyers(
            select_top_values(PER_SALE.evaluate(sales, *group_keys, **metrics)),
            sales,
            group_keys,
        ),
        select_top_values(
            PER_CUSTOMER.evaluate(buyers, *group_keys, **metrics, clientes=BUYERS)
        ),
    ]
    return union_all(rankings).select(
        "dimensao", "posicao", "valor", *metrics, "clientes"
    )


def _expand_for_subtotal(df: DataFrame, column: str, grouping_bit: int) -> DataFrame:
    """Emit each row plus a subtotal copy with a null `column` and `grouping_bit` added to `nivel`."""
    detail = {column: column, "nivel": "nivel"}
    subtotal = {column: lit(None).cast("string"), "nivel": col("nivel") + grouping_bit}
    other_columns = [name for name in df.columns if name not in detail]
    return df.select(*other_columns, explode_records([detail, subtotal]))


def sales_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by every combination of channel, region and category, with subtotals.

    Rolled-up columns are null and set a bit in the grouping ID `nivel`: 4 for channel, 2 for region
    and 1 for category. This distinguishes a subtotal from the null region of unknown customers.

    `cube` would shuffle every sale eight times to count distinct buyers. Instead, buyer totals are
    expanded only after repartitioning by customer.
    """
    group_keys = ("nivel", "canal_venda", "regiao", "categoria")
    base_totals = _buyers_with_region(
        Tables.of(spark, source), "canal_venda", "categoria"
    )
    expanded = base_totals.repartition("id_cliente").withColumn("nivel", lit(0))
    expanded = _expand_for_subtotal(
        _expand_for_subtotal(expanded, "canal_venda", 4), "categoria", 1
    )

    buyers = _PER_BUYER.evaluate(
        expanded, "id_cliente", *group_keys, **_ADDITIVE_MEASURES
    )
    regions = _PER_BUYER.evaluate(
        buyers, *group_keys, **_ADDITIVE_MEASURES, clientes=BUYERS
    )
    expanded_regions = _expand_for_subtotal(regions, "regiao", 2)
    return _PER_REGION.evaluate(
        expanded_regions, *group_keys, **_ADDITIVE_MEASURES, clientes=BUYERS
    )


def segment_price_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spend by segment and price class, with the amount paid above the market average."""
    tables = Tables.of(spark, source)
    unmonitored_defaults = {
        "classificacao_preco": "SEM_COMPARACAO",
        "possui_preco_suspeito": False,
    }
    market_prices = tables.price_comparison.select(
        "id_produto", "preco_medio_concorrentes", *unmonitored_defaults
    )
    sales = lookup(
        tables.sales_with_customer,
        market_prices,
        "id_produto",
        spread_by=["id_venda"],
        profile=tables.sale_profile,
    )
    premium = greatest(col("preco_unitario") - col("preco_medio_concorrentes"), lit(0))
    return PER_SALE.evaluate(
        sales.fillna(unmonitored_defaults),
        "segmento_cliente",
        *unmonitored_defaults,
        vendas=SALES,
        receita=REVENUE,
        clientes=BUYERS,
        produtos=PRODUCTS,
        pago_acima_da_media=Measure([], lambda: total(col("quantidade") * premium)),
    )
