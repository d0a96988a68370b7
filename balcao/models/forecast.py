"""Hourly sales forecast based on weekday, channel and hour-of-day patterns.

The model trains on one row per date, hour and channel, so after the first aggregation its cost
scales with the length of the history rather than with sales volume.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_format,
    dayofweek,
    explode,
    lit,
    median,
    sequence,
)

from balcao.functions.money import fraction, or_zero
from balcao.models.assessment import get_holdout_week, publish_predictions
from balcao.operators.frames import create_date_range
from balcao.plans.gold import TIME_CHANNEL_KEY
from balcao.plans.tables import Source, open_job
from balcao.policy import Period
from balcao.scratch import materialize
from balcao.sources.warehouse import Warehouse
from balcao.vocabulary import CHANNELS

# Holidays (MM-dd) excluded from training because their sales do not reflect a typical week.
HOLIDAYS = ("01-01", "12-25")


def _forecast_daily_sales(history: DataFrame, period: Period) -> DataFrame:
    """Forecast the `expected` sales for each date in the period.

    Uses the weekday's median, or the overall daily median if that weekday has no history, scaled
    by the ratio of the previous week's sales to their weekday medians.
    """
    weekday = dayofweek("data").alias("weekday")
    daily_sales = history.groupBy("data", weekday).agg(
        F.sum("total_vendas").alias("sold")
    )
    weekday_medians = daily_sales.groupBy("weekday").agg(median("sold").alias("usual"))
    last_week = daily_sales.filter(col("data") >= period.start - timedelta(7)).join(
        weekday_medians, "weekday"
    )

    median_sales = coalesce("usual", daily_sales.agg(median("sold")).scalar())
    trend_factor = coalesce(
        last_week.agg(fraction(F.sum("sold"), F.sum("usual"))).scalar(), lit(1)
    )
    return (
        create_date_range(history.sparkSession, period.start, period.end, "data")
        .select("data", weekday)
        .join(weekday_medians, "weekday", "left")
        .select("data", (median_sales * trend_factor).alias("expected"))
    )


def _compute_hourly_shares(history: DataFrame) -> DataFrame:
    """Compute the `share` of historical sales for each hour of day and channel."""
    total_sales = history.agg(F.sum("total_vendas")).scalar()
    hourly_totals = history.groupBy("hora", "canal_venda").agg(
        F.sum("total_vendas").alias("sold")
    )
    return hourly_totals.select(
        "hora", "canal_venda", fraction("sold", total_sales).alias("share")
    )


def _compute_baselines(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute mean hourly sales (`vendas_base`) per channel over [`start_date`, `end_date`)."""
    hourly_mean = fraction(
        F.sum("total_vendas"), lit(24 * (end_date - start_date).days)
    )
    baseline_sales = history.filter(col("data") >= start_date)
    return baseline_sales.groupBy("canal_venda").agg(hourly_mean.alias("vendas_base"))


def forecast_hourly_sales(
    hourly_sales: DataFrame,
    baseline_start: date,
    period: Period,
    holidays: Collection[str] = HOLIDAYS,
) -> DataFrame:
    """Forecast every hour and channel of `period` from the preceding `hourly_sales`.

    Each daily forecast is allocated by the historical share of each hour and channel.
    `vendas_base` is the baseline forecast: each channel's hourly mean since `baseline_start`.
    """
    hourly_sales = materialize(hourly_sales.select(*TIME_CHANNEL_KEY, "total_vendas"))
    history = hourly_sales.filter(col("data") < period.start)
    non_holiday_history = history.filter(~date_format("data", "MM-dd").isin(*holidays))
    return (
        _forecast_daily_sales(non_holiday_history, period)
        .withColumn("hora", explode(sequence(lit(0), lit(23))))
        .withColumn("canal_venda", explode(lit(list(CHANNELS))))
        .join(
            _compute_hourly_shares(non_holiday_history), ["hora", "canal_venda"], "left"
        )
        .join(
            _compute_baselines(history, baseline_start, period.start),
            "canal_venda",
            "left",
        )
        .join(hourly_sales, list(TIME_CHANNEL_KEY), "left")
        .select(
            *TIME_CHANNEL_KEY,
            or_zero("total_vendas").alias("vendas_reais"),
            or_zero(col("expected") * col("share")).alias("vendas_previstas"),
            or_zero("vendas_base").alias("vendas_base"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the baseline."""
    actual = col("vendas_reais")
    return forecast.agg(
        avg(F.abs(col("vendas_previstas") - actual)).alias("erro_modelo"),
        avg(F.abs(col("vendas_base") - actual)).alias("erro_base"),
    )


def hourly_sales_forecast(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return forecast and actual sales for a period, by default the export's last week.

    Error metrics are written to `metrics.previsao_horaria`.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    period = period or get_holdout_week(tables.policy)
    forecast = forecast_hourly_sales(
        tables.time_channel, tables.policy.period.start, period
    )
    predictions = publish_predictions(
        warehouse, "previsao_horaria", forecast, forecast_errors
    )
    return predictions.drop("vendas_base")
