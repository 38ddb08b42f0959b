"""Forecast each household's net spend for a month from the preceding months.

The forecast is a weighted blend of three estimates from a household's history: the mean, the median
and an exponentially weighted mean. One set of blend weights is selected for all households, by
holding out each household's last training month and predicting it from the earlier ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import safe_divide
from hearthledger.functions.months import month_index
from hearthledger.sources.store import VersionedStore
from hearthledger.sources.workspace import materialise

log = logging.getLogger(__name__)

HALF_LIFE_MONTHS = 4

# Grid of (mean, median, weighted mean) weights in steps of 0.25; the plain mean comes first.
BLEND_WEIGHTS = [
    (mean / 4, median / 4, (4 - mean - median) / 4)
    for mean in range(4, -1, -1)
    for median in range(5 - mean)
]


def _estimates(condition: Column) -> Column:
    """Aggregate months matching ``condition`` into mean, median and exponentially weighted mean."""
    spend = F.when(condition, F.col("expenses"))
    weight = F.when(condition, F.pow(0.5, F.col("age") / HALF_LIFE_MONTHS))
    return F.array(
        safe_divide(F.sum(spend), F.count(spend)),
        F.median(spend),
        safe_divide(F.sum(spend * weight), F.sum(weight)),
    )


def _blend(estimates_col: str, weights: tuple[float, ...]) -> Column:
    return sum(F.col(estimates_col)[i] * weight for i, weight in enumerate(weights))


def _median_absolute_error(predicted: Column, actual_col: str) -> Column:
    return F.percentile_approx(F.abs(predicted - F.col(actual_col)), 0.5)


def forecast_spend(monthly: DataFrame, month: str, min_months: int = 3) -> DataFrame:
    """Forecast spend in ``month`` for households with at least ``min_months`` months of history.

    Missing months are treated as unknown, not zero. The result also includes the plain mean as a
    ``baseline`` and the ``actual`` spend where available.
    """
    is_training = F.col("month") < month
    last_month = F.max(F.when(is_training, month_index("month"))).over(
        Window.partitionBy("household_id")
    )
    histories = materialise(
        monthly.filter(F.col("month") <= month)
        .withColumn("age", last_month - month_index("month"))
        .groupBy("household_id")
        .agg(
            F.count_if(is_training).alias("training_months"),
            _estimates(is_training).alias("estimates"),
            _estimates(F.col("age") > 0).alias("earlier_estimates"),
            F.max(F.when(F.col("age") == 0, F.col("expenses"))).alias("last_known"),
            F.max(F.when(~is_training, F.col("expenses"))).alias("actual"),
        )
        .filter(F.col("training_months") >= min_months),
        "spend-histories",
    )
    weights = _select_best_blend(histories)
    log.info("forecast of %s with weights %s", month, weights)
    return histories.select(
        "household_id",
        "training_months",
        F.col("estimates")[0].alias("baseline"),
        _blend("estimates", weights).alias("forecast"),
        "actual",
    )


def backtest_forecast(monthly: DataFrame, month: str, store_path: str) -> DataFrame:
    """Forecast a completed month and write the ``forecasts`` and ``errors`` to ``store_path``."""
    store = VersionedStore(monthly.sparkSession, store_path)
    with store.new_version() as version:
        forecasts = store.write("forecasts", version, forecast_spend(monthly, month))
        errors = store.write("errors", version, compute_forecast_errors(forecasts))
        log.info("forecast of %s: %s", month, errors.first())
    return forecasts


def _select_best_blend(histories: DataFrame) -> tuple[float, ...]:
    """Select the weights that minimise relative error, so high-spend households do not dominate."""
    actual = F.col("last_known")

    def relative_error(weights: tuple[float, ...]) -> Column:
        predicted = _blend("earlier_estimates", weights)
        return F.avg(F.abs(predicted - actual) / (F.abs(predicted) + F.abs(actual) + 1))

    errors = [
        value or 0.0
        for value in histories.agg(*map(relative_error, BLEND_WEIGHTS)).first()
    ]
    return BLEND_WEIGHTS[errors.index(min(errors))]


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the median absolute error of the forecast and the baseline."""
    return forecasts.agg(
        F.count("actual").alias("households"),
        _median_absolute_error(F.col("forecast"), "actual").alias("forecast_error"),
        _median_absolute_error(F.col("baseline"), "actual").alias("baseline_error"),
    )
