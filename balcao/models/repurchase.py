"""Repurchase propensity: each customer's probability of buying in an upcoming period.

A logistic regression is trained to predict purchases in the previous period from short-term and
long-term purchase activity. The fitted model is then applied to the features one period later.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    lit,
    log2,
    when,
)

from balcao.functions.dates import in_period
from balcao.functions.money import fraction
from balcao.models.assessment import get_holdout_week, publish_predictions
from balcao.plans.tables import Source, open_job
from balcao.policy import Period
from balcao.scratch import materialize
from balcao.sources.warehouse import Warehouse

# Half-lives, in days, of the two exponentially decayed activity features.
HALF_LIVES = (2, 7)

_TRAINING_FEATURES = [f"activity_then_{days}" for days in HALF_LIVES]
_SCORING_FEATURES = [f"activity_now_{days}" for days in HALF_LIVES]
# Use integer weights so that their sums do not depend on row order.
_FULL_WEIGHT = 2**20
# Activity is normalized by the weight of a purchase that is five half-lives old.
_LOW_WEIGHT = _FULL_WEIGHT // 32
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25


def _decayed_activity(cutoff: date, half_life: int) -> Column:
    """Aggregate time-decayed purchases before `cutoff` on a log scale, binned in steps of 0.25."""
    age_days = datediff(lit(cutoff), "data")
    weight = when(
        age_days > 0, floor(_FULL_WEIGHT * 0.5 ** (age_days / half_life))
    ).otherwise(0)
    return floor(4 * log2(1 + F.sum(weight) / _LOW_WEIGHT)) / 4


def _build_customer_features(
    sales: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Build each customer's features and labels for `period` and the previous period."""
    features = [
        _decayed_activity(feature_period.start, half_life).alias(name)
        for feature_period, names in (
            (period.previous, _TRAINING_FEATURES),
            (period, _SCORING_FEATURES),
        )
        for half_life, name in zip(HALF_LIVES, names, strict=True)
    ]
    buyer_features = sales.groupBy("id_cliente").agg(
        *features,
        count_if(col("data") < period.start).alias("compras_antes"),
        bool_or(in_period("data", period.previous)).alias("bought_then"),
        bool_or(in_period("data", period)).alias("comprou"),
    )
    return (
        customers.select("id_cliente")
        .join(buyer_features, "id_cliente", "left")
        .fillna(0)
        .fillna(False)
    )


def _fit_logistic_regression(customer_features: DataFrame) -> list[float]:
    """Fit a ridge logistic regression by Newton's method and return the intercept and coefficients.

    The log-scale features are binned in steps of 0.25, giving at most a few thousand bins for any
    number of customers. The fit only needs the counts per bin, which take a single pass.
    """
    bin_counts = customer_features.groupBy(*_TRAINING_FEATURES).agg(
        count("*"), count_if("bought_then")
    )
    bins = np.array(sorted(bin_counts.collect()), dtype=float).reshape(
        -1, len(HALF_LIVES) + 2
    )
    customer_counts = bins[:, -2]
    buyer_counts = bins[:, -1]
    x = np.column_stack([np.ones(len(bins)), bins[:, :-2]])
    weights = np.zeros(x.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(x.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 0.5 + 0.5 * np.tanh(x @ weights / 2)
        gradient = (
            x.T @ (buyer_counts - customer_counts * probability) - ridge @ weights
        )
        hessian = (
            x.T * (customer_counts * probability * (1 - probability))
        ) @ x + ridge
        weights += np.linalg.solve(hessian, gradient)
    return weights.tolist()


def score_customers(
    sales: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Return each customer's purchase probability (`probabilidade`) and actual outcome for `period`."""
    customer_features = materialize(_build_customer_features(sales, customers, period))
    log_odds, *coefficients = _fit_logistic_regression(customer_features)
    for coefficient, feature in zip(coefficients, _SCORING_FEATURES, strict=True):
        log_odds += coefficient * col(feature)
    probability = 1 / (1 + exp(-log_odds))
    return customer_features.select(
        "id_cliente", "compras_antes", probability.alias("probabilidade"), "comprou"
    )


def score_quality(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC (ties count as half), mean predicted probability and actual purchase rate.

    There is one score per feature bin, so the unpartitioned window over distinct scores is small.
    """
    counts_by_score = scores.groupBy("probabilidade").agg(
        count_if("comprou").cast("double").alias("yes"),
        count_if(~col("comprou")).alias("no"),
    )
    probability = col("probabilidade")
    positives = col("yes")
    negatives = col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy(probability)) - negatives / 2
    total_customers = F.sum(positives + negatives)
    return counts_by_score.withColumn("beaten", negatives_below).agg(
        fraction(
            F.sum(positives * col("beaten")), F.sum(positives) * F.sum(negatives)
        ).alias("auc"),
        fraction(F.sum(probability * (positives + negatives)), total_customers).alias(
            "probabilidade_media"
        ),
        fraction(F.sum(positives), total_customers).alias("fracao_comprou"),
    )


def repurchase_propensity(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Score all customers for a period, by default the export's last week.

    Evaluation metrics for that period are written to `metrics.recompra`.
    """
    tables, warehouse = open_job(spark, source, warehouse)
    period = period or get_holdout_week(tables.policy)
    scores = score_customers(tables.sale_lines, tables.customers, period)
    return publish_predictions(warehouse, "recompra", scores, score_quality)
