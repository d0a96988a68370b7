"""Revenue restatements: changes in reported daily revenue between loads, broken down by cause."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from balcao.functions.columns import explode_records
from balcao.functions.money import amount, or_zero, total
from balcao.operators.dedupe import deduplicate_by_key
from balcao.operators.frames import union_all
from balcao.plans import silver
from balcao.plans.tables import Source, Tables

_CAUSES = ("receita_novas", "receita_movida", "receita_corrigida")


def _find_restated_sales(tables: Tables) -> DataFrame:
    """Return sales each load inserts or updates, with new (`now`) and old (`was`) date and revenue."""
    date_and_revenue = struct(
        to_date("data_venda").alias("data"), silver.revenue().alias("receita")
    )
    versions_df = silver.prepare_sale_versions(
        tables.raw("vendas_lotes"), "ingerido_em"
    )
    deduplicated_df = deduplicate_by_key(
        versions_df, ["id_venda", "ingerido_em"], silver.SALE_PRECEDENCE
    )
    previous_version = lag("now").over(
        Window.partitionBy("id_venda").orderBy("ingerido_em")
    )
    return (
        deduplicated_df.select("id_venda", "ingerido_em", date_and_revenue.alias("now"))
        .join(
            tables.sale_lines.select("id_venda", date_and_revenue.alias("exported")),
            "id_venda",
            "left",
        )
        .withColumn("was", coalesce(previous_version, "exported"))
        .filter("now IS DISTINCT FROM was")
    )


def _compute_revenue_deltas(restated_df: DataFrame) -> DataFrame:
    """Compute revenue deltas for each sale's current date and, if it changed, its previous date."""
    is_new = isnull("was")
    date_changed = col("now.data") != col("was.data")
    revenue = or_zero("now.receita")
    previous_revenue = or_zero("was.receita")
    null_amount = amount(lit(None))
    correction = when(~is_new, revenue - previous_revenue)
    new_date_deltas = [
        when(is_new, revenue),
        when(date_changed, previous_revenue),
        correction,
    ]
    old_date_deltas = [null_amount, -previous_revenue, null_amount]
    records = [
        {"data": date, **dict(zip(_CAUSES, map(amount, deltas), strict=True))}
        for date, deltas in (
            ("now.data", new_date_deltas),
            (when(date_changed, col("was.data")), old_date_deltas),
        )
    ]
    return restated_df.select("ingerido_em", explode_records(records)).dropna(
        subset="data"
    )


def revenue_restatement_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Return each date's revenue before and after each load affecting it, reconciled to the cent.

    The difference is split into new sales, sales that moved between dates, and corrected amounts.
    The export is always the baseline, regardless of later merges into the stored sales.
    """
    tables = Tables.of(spark, source).built_on({})
    grouped_deltas = _compute_revenue_deltas(_find_restated_sales(tables)).groupBy(
        "ingerido_em", "data"
    )
    cause_totals = (total(cause).alias(cause) for cause in _CAUSES)
    load_deltas_df = grouped_deltas.agg(
        count("*").alias("vendas_afetadas"), *cause_totals
    )
    # The export has a null ingestion time, so it sorts first as each date's opening balance.
    baseline_df = tables.sale_lines.groupBy("data").agg(
        total("receita").alias("receita_novas")
    )
    net_change = sum(map(or_zero, _CAUSES))
    running_total = F.sum(net_change).over(
        Window.partitionBy("data").orderBy("ingerido_em")
    )
    return (
        union_all([load_deltas_df, baseline_df])
        .select(
            "ingerido_em",
            "data",
            "vendas_afetadas",
            amount(running_total - net_change).alias("receita_antes"),
            *_CAUSES,
            amount(running_total).alias("receita_depois"),
        )
        .dropna(subset="ingerido_em")
    )
