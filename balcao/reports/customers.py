"""Customer dashboard reports: segmentation, spend and location.

These reports are based on the customer table. They include customers with no purchases and exclude
sales to unknown customers.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, to_date

from balcao.functions.labels import position_in
from balcao.functions.money import amount, fraction, percent
from balcao.operators.ranking import RangeSortedFrame, row_number_over
from balcao.plans.gold import order_by_revenue, customer_segment
from balcao.plans.tables import Source, Tables
from balcao.policy import SegmentLimits
from balcao.reports.filters import (
    ALL_CUSTOMERS,
    CustomerFilter,
    channel_label,
    explode_selections_with_empty,
    explode_selections,
)
from balcao.reports.measures import (
    CUSTOMERS,
    PER_CUSTOMER,
    PER_SALE,
    REVENUE,
    REVENUE_OR_ZERO,
    SALES,
    TICKET,
    VIP_SHARE,
    VIPS,
)
from balcao.vocabulary import SEGMENTS

# Filter presets for the dashboard.
KPI_SELECTIONS = {
    "todos": ALL_CUSTOMERS,
    "norte_nordeste": CustomerFilter(regions=("Norte", "Nordeste")),
    "melhores_sudeste": CustomerFilter(
        segments=("VIP", "TOP_TIER"), regions=("Sudeste",)
    ),
}
RANKING_SELECTIONS = {
    name: KPI_SELECTIONS[name] for name in ("todos", "melhores_sudeste")
}

FORMER_LIMITS = SegmentLimits(vip=Decimal(10000), top_tier=Decimal(5000))


def customer_kpis(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, CustomerFilter] | None = None,
) -> DataFrame:
    """Compute customers, VIPs, revenue, VIP revenue share and average ticket by selection."""
    return PER_CUSTOMER.evaluate(
        explode_selections_with_empty(
            Tables.of(spark, source).customer_totals, selections or KPI_SELECTIONS
        ),
        "selecao",
        clientes=CUSTOMERS,
        clientes_vip=VIPS,
        receita=REVENUE_OR_ZERO,
        pct_receita_vip=VIP_SHARE,
        ticket_medio=TICKET,
    )


def _aggregate_customers(
    spark: SparkSession,
    source: Source,
    selection: CustomerFilter,
    *group_keys: Column | str
) -> DataFrame:
    customers = Tables.of(spark, source).customer_totals.filter(selection.condition)
    return PER_CUSTOMER.evaluate(
        customers,
        *group_keys,
        clientes=CUSTOMERS,
        compras=SALES,
        receita=REVENUE,
        ticket_medio=TICKET
    )


def _sum_over_all_segments(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy())


def segment_summary(
    spark: SparkSession, source: Source, selection: CustomerFilter = ALL_CUSTOMERS
) -> DataFrame:
    """Aggregate customers, purchases, revenue, average ticket and revenue share by segment."""
    display_order = position_in("segmento_cliente", SEGMENTS).alias("ordem")
    segments = _aggregate_customers(
        spark, source, selection, "segmento_cliente", display_order
    )
    share = percent("receita", _sum_over_all_segments("receita"), decimals=1)
    return segments.withColumn("participacao_pct", share)


def revenue_by_region(
    spark: SparkSession, source: Source, selection: CustomerFilter = ALL_CUSTOMERS
) -> DataFrame:
    """Aggregate customer metrics by region and rank the regions by revenue."""
    regions = _aggregate_customers(spark, source, selection, "regiao")
    return regions.withColumn("posicao", row_number_over(order_by_revenue("regiao")))


def state_summary(
    spark: SparkSession, source: Source, selection: CustomerFilter = ALL_CUSTOMERS
) -> DataFrame:
    """Aggregate customer metrics by state."""
    return _aggregate_customers(
        spark, source, selection, "estado", "nome_estado", "regiao"
    )


def region_segment_summary(
    spark: SparkSession, source: Source, selection: CustomerFilter = ALL_CUSTOMERS
) -> DataFrame:
    """Rank customer segments by revenue within each region."""
    return (
        _aggregate_customers(spark, source, selection, "regiao", "segmento_cliente")
        .withColumnRenamed("compras", "vendas")
        .withColumn(
            "posicao_na_regiao",
            row_number_over(order_by_revenue("segmento_cliente"), within=["regiao"]),
        )
    )


def customer_ranking(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, CustomerFilter] | None = None,
) -> DataFrame:
    """Return the customers in each selection with their global revenue rank."""
    ranked = Tables.of(spark, source).customer_segments
    return explode_selections(ranked, selections or RANKING_SELECTIONS).select(
        "selecao",
        "ranking_receita",
        "id_cliente",
        "nome_cliente",
        "estado",
        "nome_estado",
        "regiao",
        "segmento_cliente",
        "total_compras",
        "receita",
        "ultima_compra",
    )


def customers_to_activate(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with no purchases and the days from their sign-up to the last sales date."""
    tables = Tables.of(spark, source)
    buyers = tables.sale_lines.select("id_cliente").distinct()
    last_sales_date = tables.time_channel.agg(F.max("data")).scalar()
    return tables.customers.join(buyers, "id_cliente", "left_anti").select(
        "id_cliente",
        "nome_cliente",
        "estado",
        "regiao",
        "data_cadastro",
        datediff(last_sales_date, to_date("data_cadastro")).alias(
            "dias_desde_cadastro"
        ),
    )


def segment_channel_preference(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by segment and channel, and flag each segment's top channel by revenue."""
    tables = Tables.of(spark, source)
    purchases = PER_SALE.evaluate(
        tables.reported_sales,
        "id_cliente",
        "canal_venda",
        total_compras=SALES,
        receita=REVENUE,
    )
    segments = tables.customer_totals.select("id_cliente", "segmento_cliente")
    segment_channel_totals = PER_CUSTOMER.evaluate(
        purchases.join(segments, "id_cliente"),
        "segmento_cliente",
        channel_label(),
        vendas=SALES,
        receita=REVENUE,
        ticket_medio=TICKET,
        clientes=CUSTOMERS,
    )
    channel_rank = row_number_over(
        order_by_revenue("canal"), within=["segmento_cliente"]
    )
    return segment_channel_totals.withColumn("preferido", channel_rank == 1)


def segment_limit_comparison(
    spark: SparkSession,
    source: Source,
    former: SegmentLimits = FORMER_LIMITS,
    current: SegmentLimits | None = None,
) -> DataFrame:
    """Summarize how customers and revenue move between segments when the thresholds change.

    `current` defaults to the policy's segment thresholds.
    """
    tables = Tables.of(spark, source)
    transitions = PER_CUSTOMER.evaluate(
        tables.customer_totals,
        customer_segment(former).alias("segmento_antigo"),
        customer_segment(current or tables.policy.segments).alias("segmento_atual"),
        clientes=CUSTOMERS,
        receita=REVENUE,
    )
    return transitions.withColumn(
        "fracao_clientes", fraction("clientes", _sum_over_all_segments("clientes"))
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by revenue and compute the cumulative revenue share."""
    customers = Tables.of(spark, source).customer_totals
    revenues = customers.select("id_cliente", "segmento_cliente", "receita")
    ranked = (
        RangeSortedFrame.by(revenues, order_by_revenue("id_cliente"))
        .rank("ranking_receita")
        .running_sum("receita", "so_far", total="overall")
    )
    return ranked.rows.select(
        "id_cliente",
        "ranking_receita",
        "segmento_cliente",
        "receita",
        amount("so_far").alias("receita_acumulada"),
        fraction("so_far", "overall").alias("fracao_acumulada"),
    )
