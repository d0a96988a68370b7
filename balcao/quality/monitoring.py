"""Data quality alerts based on the daily failure rates of two warning rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, to_date

from balcao.functions.money import fraction
from balcao.operators.frames import union_all
from balcao.plans.tables import Source, open_job
from balcao.sources.warehouse import Warehouse

ALERTS = "metrics.alertas"


def _daily_failure_rates(
    df: DataFrame, rule_name: str, date_col: Column, is_failure: Column
) -> DataFrame:
    return (
        df.groupBy(lit(rule_name).alias("regra"), date_col.alias("data"))
        .agg(count("*").alias("avaliadas"), count_if(is_failure).alias("falhas"))
        .dropna(subset="data")
        .withColumn("taxa", fraction("falhas", "avaliadas"))
    )


def _failure_rate_increased() -> Column:
    """Check whether a day's rate exceeds the previous day's, cross-multiplying to avoid rounding."""
    previous_evaluated, previous_failed = (
        lag(column).over(Window.orderBy("data")).cast("decimal(18,0)")
        for column in ("avaliadas", "falhas")
    )
    has_increased = (
        col("falhas") * previous_evaluated > col("avaliadas") * previous_failed
    )
    return coalesce(has_increased, lit(False))


def quality_alerts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write two daily warning rates to `metrics.alertas`, flagging the days that trigger an alert.

    Sales of unregistered products alert when their rate reaches the tolerance threshold. Suspect
    quotes alert whenever their rate exceeds that of the previous day with quotes.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    unregistered_rates_df = _daily_failure_rates(
        tables.sales, "produto_cadastrado", col("data"), ~col("produto_cadastrado")
    )
    suspect_rates_df = _daily_failure_rates(
        tables.competitor_prices,
        "preco_plausivel",
        to_date("data_coleta"),
        col("preco_suspeito"),
    )
    reaches_threshold = (
        col("falhas") >= col("avaliadas") * tables.policy.unregistered_tolerance
    )
    alert_dfs = [
        unregistered_rates_df.withColumn("alerta", reaches_threshold),
        suspect_rates_df.withColumn("alerta", _failure_rate_increased()),
    ]
    return (
        warehouse[ALERTS]
        .replace(union_all(alert_dfs), comment="Warning rates by day.")
        .read()
    )
