"""Commercial dashboard reports: sales by time, channel and product."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, datediff, desc, explode, lit

from balcao.functions.money import fraction, or_zero
from balcao.operators.frames import create_date_range, union_all
from balcao.operators.ranking import row_number_over, top_n_per_group
from balcao.plans import gold
from balcao.plans.gold import order_by_revenue
from balcao.plans.silver import weekday_columns
from balcao.plans.tables import Source, Tables
from balcao.policy import Period, Policy
from balcao.reports.filters import (
    ALL_SALES,
    SalesFilter,
    channel_label,
    explode_selections_with_empty,
    explode_selections,
    with_empty_groups,
)
from balcao.reports.measures import (
    DAYS,
    PER_HOUR,
    PER_PRODUCT,
    PER_SALE,
    REVENUE,
    REVENUE_PER_DAY,
    SALES,
    TICKET,
    UNITS,
)
from balcao.vocabulary import TOTAL

CHRISTMAS_WEEK = Period(date(2025, 12, 19), date(2025, 12, 25))


def standard_selections(policy: Policy) -> dict[str, SalesFilter]:
    """Return the dashboard's filter presets: all sales, online only, and stores at Christmas."""
    return {
        "padrao": SalesFilter(policy.period),
        "online": SalesFilter(policy.period, ["E-commerce"]),
        "loja_natal": SalesFilter(CHRISTMAS_WEEK, ["Loja física"]),
    }


def commercial_dataset(
    spark: SparkSession, source: Source, selection: SalesFilter | None = None
) -> DataFrame:
    """Return the dashboard's sales rows with display labels. Defaults to the policy period."""
    tables = Tables.of(spark, source)
    selection = selection or SalesFilter(tables.policy.period)
    return tables.sales_with_product.filter(selection.condition).select(
        "id_venda",
        "data_venda",
        "data",
        "dia_semana",
        "dia_semana_num",
        "hora",
        channel_label(),
        "id_produto",
        "nome_produto",
        "categoria",
        "quantidade",
        "receita",
    )


def commercial_kpis(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, SalesFilter] | None = None,
) -> DataFrame:
    """Compute revenue, sales, average ticket, units and revenue per selling day by selection."""
    tables = Tables.of(spark, source)
    return PER_HOUR.evaluate(
        explode_selections_with_empty(
            tables.time_channel, selections or standard_selections(tables.policy)
        ),
        "selecao",
        receita=REVENUE,
        vendas=SALES,
        ticket_medio=TICKET,
        itens_vendidos=UNITS,
        receita_media_dia=REVENUE_PER_DAY,
    )


def _get_hourly_sales(
    spark: SparkSession, source: Source, selection: SalesFilter
) -> DataFrame:
    return Tables.of(spark, source).time_channel.filter(selection.condition)


def revenue_by_day_channel(
    spark: SparkSession, source: Source, selection: SalesFilter = ALL_SALES
) -> DataFrame:
    """Aggregate revenue by date and channel."""
    hourly_sales = _get_hourly_sales(spark, source, selection)
    return PER_HOUR.evaluate(hourly_sales, "data", channel_label(), receita=REVENUE)


def revenue_by_channel(
    spark: SparkSession, source: Source, selection: SalesFilter = ALL_SALES
) -> DataFrame:
    """The online shop against the stores."""
    hourly_sales = _get_hourly_sales(spark, source, selection)
    return PER_HOUR.evaluate(
        hourly_sales,
        channel_label(),
        receita=REVENUE,
        vendas=SALES,
        ticket_medio=TICKET,
    )


def revenue_by_weekday(
    spark: SparkSession,
    source: Source,
    selection: SalesFilter = ALL_SALES,
    count_idle_days: bool = False,
) -> DataFrame:
    """Aggregate revenue by weekday and flag the top weekday by daily average and by total.

    Some weekdays occur more often than others in a period, so the two flags can differ; the average
    is the fair comparison. Dates without sales count only if `count_idle_days` is set, which fills
    them in from the selected period, falling back to the policy period.
    """
    tables = Tables.of(spark, source)
    hourly_sales = _get_hourly_sales(spark, tables, selection)
    if count_idle_days:
        period = selection.period or tables.policy.period
        dates = create_date_range(spark, period.start, period.end, "data").withColumn(
            "receita", lit(0)
        )
        hourly_sales = union_all(
            [hourly_sales, dates.withColumns(weekday_columns("data"))]
        )
    weekday_totals = PER_HOUR.evaluate(
        hourly_sales,
        "dia_semana_num",
        "dia_semana",
        dias=DAYS,
        receita=REVENUE,
        receita_media_dia=REVENUE_PER_DAY,
    )
    return weekday_totals.withColumns(
        {
            "lider_media": row_number_over(
                [desc("receita_media_dia"), "dia_semana_num"]
            )
            == 1,
            "lider_total": row_number_over(order_by_revenue("dia_semana_num")) == 1,
        }
    )


def revenue_by_hour(
    spark: SparkSession, source: Source, selection: SalesFilter = ALL_SALES
) -> DataFrame:
    """Rank the hours of the day by revenue, where rank 1 is the highest."""
    hourly_totals = PER_HOUR.evaluate(
        _get_hourly_sales(spark, source, selection),
        "hora",
        receita=REVENUE,
        vendas=SALES,
        ticket_medio=TICKET,
    )
    return hourly_totals.withColumn(
        "posicao", row_number_over(order_by_revenue("hora"))
    )


def revenue_by_category(
    spark: SparkSession, source: Source, selection: SalesFilter = ALL_SALES
) -> DataFrame:
    """Rank categories by revenue, treating unregistered products as their own category."""
    tables = Tables.of(spark, source)
    if selection == ALL_SALES:
        products = tables.product_totals
    else:
        filtered_sales = tables.reported_sales.filter(selection.condition)
        products = gold.product_totals(filtered_sales, tables.product_labels)
    categories = PER_PRODUCT.evaluate(products, "categoria", receita=REVENUE)
    return categories.withColumn(
        "posicao", row_number_over(order_by_revenue("categoria"))
    )


def top_products_filtered(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, SalesFilter] | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the top products by revenue for each selection, filtering before ranking."""
    tables = Tables.of(spark, source)
    metrics = {
        "vendas": SALES,
        "itens_vendidos": UNITS,
        "receita": REVENUE,
        "ticket_medio": TICKET,
    }
    sales = explode_selections(
        tables.reported_sales, selections or standard_selections(tables.policy)
    )
    totals = PER_SALE.evaluate(sales, "selecao", "id_produto", **metrics)
    top_products = top_n_per_group(
        totals, ["selecao"], order_by_revenue("id_produto"), count, "posicao"
    )
    labels = tables.product_labels.select("id_produto", *gold.PRODUCT_ATTRIBUTES)
    return gold.label_unregistered(
        top_products.join(labels, "id_produto", "left")
    ).select("selecao", "posicao", "id_produto", "nome_produto", "categoria", *metrics)


def top_products_per_category(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their share of the category total."""
    products = Tables.of(spark, source).product_totals
    order = order_by_revenue("id_produto")
    top_products = top_n_per_group(
        products, ["categoria"], order, count, "ranking_na_categoria"
    )
    categories = PER_PRODUCT.evaluate(products, "categoria", category_revenue=REVENUE)
    return top_products.join(categories, "categoria").select(
        "categoria",
        "ranking_na_categoria",
        "id_produto",
        "nome_produto",
        "receita",
        fraction("receita", "category_revenue").alias("participacao"),
    )


def sales_period(spark: SparkSession, source: Source) -> DataFrame:
    """Report each channel's date range and gaps, and check the range against the policy period."""
    tables = Tables.of(spark, source)
    channel_and_total = explode(array("canal_venda", lit(TOTAL))).alias("canal_venda")
    channel_dates = tables.time_channel.select(channel_and_total, "data")
    min_date = F.min("data")
    max_date = F.max("data")
    expected = tables.policy.period
    selling_days = count_distinct("data")
    return (
        with_empty_groups(channel_dates, "canal_venda", [TOTAL])
        .groupBy("canal_venda")
        .agg(
            min_date.alias("inicio"),
            max_date.alias("fim"),
            selling_days.alias("dias_com_venda"),
            (or_zero(datediff(max_date, min_date) + 1) - selling_days).alias(
                "dias_sem_venda"
            ),
            (
                min_date.eqNullSafe(expected.start) & max_date.eqNullSafe(expected.end)
            ).alias("confere"),
        )
    )
