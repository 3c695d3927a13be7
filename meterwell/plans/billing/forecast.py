"""Forecast each workspace's spend from its trend and weekend effect."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.money import total_cost
from meterwell.plans.billing.pricing import read_priced_usage
from meterwell.settings import DEFAULT_AS_OF, Days, require


def _build_features(date_column: str, first_day: date) -> list[Column]:
    """Return the regression features: intercept, days since `first_day` and a weekend indicator."""
    return [
        F.lit(1),
        F.datediff(date_column, F.lit(first_day)),
        (F.weekday(date_column) >= 5).cast("int"),
    ]


def _compute_inverse_gram(first_day: date, num_days: int) -> np.ndarray:
    day_offsets = np.arange(num_days)
    design_matrix = np.column_stack(
        [np.ones(num_days), day_offsets, (first_day.weekday() + day_offsets) % 7 >= 5]
    )
    return np.linalg.inv(design_matrix.T @ design_matrix)


def daily_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    history_days: int = 96,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each workspace's daily cost by fitting `level + trend * day + effect * weekend`.

    Uses ordinary least squares, treating days without usage as zero cost. All workspaces share the
    same design matrix, so their normal equations differ only in three weighted cost sums. A single
    aggregation therefore fits every workspace, without filling in missing days.
    """
    require(history_days >= 7, "the history must span a whole week")
    require(horizon_days >= 1, "the horizon must be at least one day")
    history = Days.before(as_of, history_days)
    training_features = _build_features("usage_date", history.first)
    moments = (
        read_priced_usage(spark, data_dir)
        .filter(history.include("usage_date") & F.col("workspace_id").isNotNull())
        .groupBy("workspace_id", "usage_date")
        .agg(total_cost("list_cost").cast("double").alias("cost"))
        .groupBy("workspace_id")
        .agg(
            F.array(
                *(F.sum(feature * F.col("cost")) for feature in training_features)
            ).alias("moments")
        )
    )
    coefficients = [
        sum(weight * F.col("moments")[index] for index, weight in enumerate(row))
        for row in _compute_inverse_gram(history.first, history_days).tolist()
    ]
    prediction = sum(
        coefficient * feature
        for coefficient, feature in zip(
            coefficients, _build_features("forecast_date", history.first)
        )
    )
    forecast_dates = F.sequence(
        F.lit(as_of), F.lit(as_of + timedelta(days=horizon_days - 1))
    )
    return moments.withColumn("forecast_date", F.explode(forecast_dates)).select(
        "workspace_id",
        "forecast_date",
        prediction.alias("forecast_cost"),
        coefficients[1].alias("daily_trend"),
    )
