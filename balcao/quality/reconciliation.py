"""Row count and revenue reconciliation across layers, and the impact of data quality issues."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, when

from balcao.functions.labels import position_in
from balcao.functions.money import amount, or_zero, percent, total
from balcao.operators.expectations import all_rules_pass
from balcao.operators.frames import union_all
from balcao.operators.ranking import row_number_over
from balcao.plans import silver
from balcao.plans.declarations import SILVER_TABLES, SilverDeclaration
from balcao.plans.scoreboard import count_orphan_records
from balcao.plans.tables import Source, Tables
from balcao.vocabulary import SEVERITIES


def _reconcile_row_counts(tables: Tables, declaration: SilverDeclaration) -> DataFrame:
    received_count = col("received")
    valid_count = col("usable")
    grouped_by_key = declaration.tested(tables).groupBy(*declaration.key)
    counts_df = grouped_by_key.agg(
        count("*").alias("received"),
        count_if(all_rules_pass(declaration.rules)).alias("usable"),
    )
    return counts_df.agg(
        lit(declaration.short_name).alias("tabela"),
        or_zero(F.sum(received_count)).alias("recebidas"),
        or_zero(F.sum(received_count - valid_count)).alias("rejeitadas"),
        or_zero(F.sum(when(valid_count > 0, valid_count - 1))).alias("repetidas"),
        declaration.plan(tables).agg(count("*")).scalar().alias("mantidas"),
    )


def row_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of each export that were rejected, dropped as duplicates, or kept in silver.

    The first two counts come from the export and the third from silver, so `confere` is false
    whenever silver has lost or gained a row.
    """
    tables = Tables.of(spark, source)
    counts_df = union_all(
        _reconcile_row_counts(tables, declaration) for declaration in SILVER_TABLES
    )
    return counts_df.withColumn(
        "confere", expr("recebidas = rejeitadas + repetidas + mantidas")
    )


def _compute_totals(
    source_name: str, df: DataFrame, sales_count_col: str | None = None
) -> DataFrame:
    """Return total sales and revenue. Without `sales_count_col`, each row counts as one sale."""
    return df.agg(
        lit(source_name).alias("fonte"),
        (or_zero(F.sum(sales_count_col)) if sales_count_col else count("*")).alias(
            "vendas"
        ),
        or_zero(total("receita")).alias("receita"),
    )


def _diff_from_silver(metric: str) -> Column:
    silver_value = F.max(when(col("fonte") == "silver", col(metric)))
    return col(metric) - silver_value.over(Window.partitionBy())


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales and revenue totals of each layer and their differences from silver.

    Bronze exceeds silver by its duplicate sales, `so_cadastrados` shows what an inner join with the
    catalogue would drop, and the customer table lacks exactly the sales to unknown customers.
    """
    tables = Tables.of(spark, source).with_sales_cleaned()
    valid_bronze_df = silver.prepare_sale_versions(tables.raw("vendas")).withColumn(
        "receita", silver.revenue()
    )
    layer_totals = [
        _compute_totals("bronze_validas", valid_bronze_df),
        _compute_totals("silver", tables.sale_lines),
        _compute_totals("so_cadastrados", tables.sales.filter("produto_cadastrado")),
        _compute_totals("vendas_temporais", tables.time_channel, "total_vendas"),
        _compute_totals("vendas_produtos", tables.product_totals, "total_vendas"),
        _compute_totals(
            "clientes_segmentacao", tables.customer_totals, "total_compras"
        ),
        _compute_totals("vendas_detalhadas", tables.sales_wide),
    ]
    return (
        union_all(layer_totals)
        .withColumn("diferenca_vendas", _diff_from_silver("vendas"))
        .withColumn("diferenca_receita", amount(_diff_from_silver("receita")))
        .withColumn("confere", expr("diferenca_vendas = 0 AND diferenca_receita = 0"))
    )


def quality_revenue_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scoreboard ranked by severity, with the percentage of revenue each issue affects."""
    tables = Tables.of(spark, source)
    total_revenue = tables.time_channel.agg(total("receita")).scalar()
    severity_order = [
        position_in("severidade", SEVERITIES),
        desc("linhas_afetadas"),
        "regra",
    ]
    return tables.scoreboard.withColumns(
        {
            "pct_da_receita": percent("receita_afetada", total_revenue, decimals=2),
            "ordem": row_number_over(severity_order),
        }
    )


def extended_quality_scoreboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scoreboard plus sales to unknown customers and quotes for unregistered products.

    These orphan records are the only silver rows excluded from a gold table. Sales to unknown
    customers are the reason the customer table can fail to reconcile.
    """
    tables = Tables.of(spark, source)
    orphan_counts_df = count_orphan_records(
        tables.sale_lines, tables.quotes, tables.catalogue, tables.customers
    )
    return union_all([tables.scoreboard, orphan_counts_df])
