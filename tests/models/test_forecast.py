from datetime import date, timedelta
from statistics import fmean

import pytest

from balcao import Tables
from balcao.models.forecast import hourly_sales_forecast
from tests.support.frames import collect_multiset
from tests.support.shop import sale

HISTORY_DATES = [date(2025, 12, 13) + timedelta(days) for days in range(23)]


def test_forecast_follows_seasonality_and_ignores_holidays_and_future_sales(
    spark, exports
):
    volumes = {day: 6 if day.isoweekday() == 6 else 2 for day in HISTORY_DATES}
    volumes |= {date(2025, 12, 25): 40, date(2026, 1, 1): 40, date(2026, 1, 6): 50}
    sales = [
        sale(f"{day}/{n}", f"{day} 09:15")
        for day in volumes
        for n in range(volumes[day])
    ]
    edge_case_sales = [
        sales[0],
        sale("invalid", "2025-12-14 20:00", units=0),
        sale("undated", None),
    ]

    forecast = hourly_sales_forecast(
        spark, exports(vendas=sales + edge_case_sales)
    ).collect()
    assert len(forecast) == 7 * 24 * 2
    for day, hour, channel, actual, predicted in forecast:
        is_active_slot = (hour, channel) == (9, "ecommerce")
        assert actual == is_active_slot * volumes.get(day, 0)
        assert predicted == pytest.approx(
            is_active_slot * (6 if day.isoweekday() == 6 else 2)
        )


def test_forecast_is_zero_without_history(spark, exports):
    forecast_df = hourly_sales_forecast(
        spark, exports(vendas=[sale("v1", "2026-01-05 00:00")])
    )
    assert collect_multiset(forecast_df, "vendas_previstas") == {(0.0,): 336}


def test_holdout_mae_is_at_most_half_of_baseline(spark, warehouse, samples):
    source_dir = str(samples / "sf0.01")
    forecast = hourly_sales_forecast(spark, source_dir, warehouse).collect()
    history_df = Tables.from_exports(spark, source_dir).sale_lines.filter(
        "data < '2026-01-05'"
    )
    baseline = {
        channel: count / 552
        for (channel,), count in collect_multiset(history_df, "canal_venda").items()
    }

    model_mae = fmean(abs(row.vendas_previstas - row.vendas_reais) for row in forecast)
    baseline_mae = fmean(
        abs(baseline[row.canal_venda] - row.vendas_reais) for row in forecast
    )
    assert model_mae <= baseline_mae / 2
    reported_metrics = warehouse["metrics.previsao_horaria"].read().first()
    assert tuple(reported_metrics) == pytest.approx((model_mae, baseline_mae))
