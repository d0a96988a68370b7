"""Business measures and the table grains at which they are evaluated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from balcao.functions.columns import explode_records
from balcao.functions.money import amount, fraction, or_zero, per
from balcao.operators.frames import union_all
from balcao.operators.measures import Grain, Measure
from balcao.plans.tables import Source, Tables


def _mean_gap(points: Column, products: Column) -> Column:
    """Convert summed percentage points to a mean gap, expressed as a fraction.

    Both operands are scaled to whole numbers so that equal means compare equal.
    """
    return fraction(100 * points, 10_000 * products)


REVENUE = Measure(["revenue"], amount)
REVENUE_OR_ZERO = Measure(["revenue"], lambda revenue: amount(or_zero(revenue)))
SALES = Measure(["sales"], or_zero)
UNITS = Measure(["units"])
UNITS_OR_ZERO = Measure(["units"], or_zero)
TICKET = Measure(["revenue", "sales"], per)
DAYS = Measure(["days"])
REVENUE_PER_DAY = Measure(["revenue", "days"], per)
BUYERS = Measure(["buyers"])

CUSTOMERS = Measure(["customers"])
VIPS = Measure(["vips"])
VIP_SHARE = Measure(["vip_revenue", "revenue"], fraction)

PRODUCTS = Measure(["products"])
SUSPECT_PRODUCTS = Measure(["suspects"])
CONFIRMED_PRODUCTS = Measure(["confirmed"])
CONFIRMED_MOST_EXPENSIVE = Measure(["confirmed_dearest"])
CONFIRMED_MOST_EXPENSIVE_REVENUE = Measure(["confirmed_dearest_revenue"], amount)
MARKET_GAP = Measure(["gap", "products"], _mean_gap)
CONFIRMED_MARKET_GAP = Measure(["confirmed_gap", "confirmed"], _mean_gap)

IS_CONFIRMED_MOST_EXPENSIVE = (
    "classificacao_preco = 'MAIS_CARO_QUE_TODOS' AND NOT possui_preco_suspeito"
)

_TOTALS = {
    "revenue": "sum(receita)",
    "sales": "sum(total_vendas)",
    "units": "sum(itens_vendidos)",
}

PER_SALE = Grain(
    "sale",
    {
        "revenue": "sum(coalesce(receita, 0))",
        "sales": "count(*)",
        "units": "sum(quantidade)",
        "days": "count(DISTINCT data)",
        "buyers": "count(DISTINCT id_cliente)",
        "products": "count(DISTINCT id_produto)",
    },
)
PER_HOUR = Grain(
    "date, hour and channel",
    {**_TOTALS, "days": "count(DISTINCT data)"},
    non_additive=["clientes_unicos"],
)
PER_PRODUCT = Grain(
    "sold product",
    {**_TOTALS, "products": "count(*)"},
    non_additive=["ticket_medio"],
)
PER_CUSTOMER = Grain(
    "customer",
    {
        "revenue": "sum(receita)",
        "sales": "sum(total_compras)",
        "buyers": "count_if(total_compras > 0)",
        "customers": "count(id_cliente)",
        "vips": "count_if(segmento_cliente = 'VIP')",
        "vip_revenue": "sum(IF(segmento_cliente = 'VIP', receita, 0))",
    },
    non_additive=["ticket_medio"],
)
PER_MONITORED_PRODUCT = Grain(
    "monitored product",
    {
        "revenue": "sum(receita)",
        "units": "sum(itens_vendidos)",
        "products": "count(id_produto)",
        "suspects": "count_if(possui_preco_suspeito)",
        "confirmed": "count_if(NOT possui_preco_suspeito)",
        "confirmed_dearest": f"count_if({IS_CONFIRMED_MOST_EXPENSIVE})",
        "confirmed_dearest_revenue": f"sum(IF({IS_CONFIRMED_MOST_EXPENSIVE}, receita, NULL))",
        "gap": "sum(diferenca_pct_vs_media)",
        "confirmed_gap": "sum(IF(possui_preco_suspeito, NULL, diferenca_pct_vs_media))",
    },
)

_SHARED_MEASURES = {
    "receita": REVENUE_OR_ZERO,
    "vendas": SALES,
    "itens_vendidos": UNITS_OR_ZERO,
    "ticket_medio": TICKET,
    "receita_media_dia": REVENUE_PER_DAY,
    "compradores": BUYERS,
}


def _evaluate_shared_measures(
    table_name: str, df: DataFrame, grain: Grain
) -> DataFrame:
    supported = {
        name: measure
        for name, measure in _SHARED_MEASURES.items()
        if not grain.objection(measure)
    }
    records = [
        {"medida": lit(name), "valor": amount(name if name in supported else lit(None))}
        for name in _SHARED_MEASURES
    ]
    values = grain.evaluate(df, **supported).select(explode_records(records))
    is_supported = col("medida").isin(*supported).alias("permitida")
    return values.select(
        lit(table_name).alias("fonte"), "medida", is_supported, "valor"
    )


def shared_measures_across_grains(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the six shared measures on each gold sales table, flagging unsupported ones."""
    tables = Tables.of(spark, source)
    return union_all(
        [
            _evaluate_shared_measures(
                "vendas_temporais", tables.time_channel, PER_HOUR
            ),
            _evaluate_shared_measures(
                "vendas_produtos", tables.product_totals, PER_PRODUCT
            ),
            _evaluate_shared_measures(
                "clientes_segmentacao", tables.customer_totals, PER_CUSTOMER
            ),
            _evaluate_shared_measures(
                "vendas_detalhadas", tables.reported_sales, PER_SALE
            ),
        ]
    )
