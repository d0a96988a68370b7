"""Helpers for storing model predictions together with their evaluation metrics."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from balcao.policy import Period, Policy
from balcao.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_holdout_week(policy: Policy) -> Period:
    """Return the export's last week, used for evaluation. Models train only on earlier sales."""
    return Period(policy.period.end - timedelta(6), policy.period.end)


def publish_predictions(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write predictions to `models.<name>`, then write one metrics row to `metrics.<name>` and log it."""
    stored_predictions = warehouse[f"models.{name}"].replace(predictions).read()
    metrics_table = warehouse[f"metrics.{name}"].replace(evaluate(stored_predictions))
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, metrics_table.read().first().asDict())
    return stored_predictions
