"""Predict job: reload the saved model and score every observed line-day.

The full processed history is laid on each line's calendar, packed, joined to
the model table on the line, and filtered one step ahead with the saved
parameters and standardization. Predictions carry intervals and are written
as one table; future forecasts continue the filter past each line's last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.config import RESTRICTED_SERVICE, SPLIT_DATE
from railtally.operators import forecast, panel
from railtally.plans.fit import SEASONAL_START, saved_components
from railtally.sources import versions

PARAM_COLUMNS = ["mean", "sd", *SEASONAL_START]


def packed_with_model(processed: DataFrame, model: DataFrame) -> DataFrame:
    """Packed line series with their model row.

    A line without rows in the training year has no row in the model; it gets
    the shared fitted parameters and is standardized by its own rides.
    """
    packed = panel.line_points(processed).join(model.select("line", *PARAM_COLUMNS), "line", "left")
    shared = model.select(*SEASONAL_START).first()
    return packed.withColumns(
        {name: F.coalesce(name, F.lit(shared[name])) for name in SEASONAL_START} if shared else {})


def predictions(processed: DataFrame, model: DataFrame, z: float = 1.96) -> DataFrame:
    """One-step predictions with intervals for every observed line-day."""
    scored = forecast.score_series(packed_with_model(processed, model), "line", "seasonal",
                                   params=SEASONAL_START, split=SPLIT_DATE, components=saved_components(model))
    return forecast.with_intervals(scored, z)


def future(processed: DataFrame, model: DataFrame, horizon: int = 28,
           z: float = 1.96) -> DataFrame:
    """Forecasts for the ``horizon`` days after each line's last observed day, on days it runs."""
    scored = forecast.score_series(packed_with_model(processed, model), "line", "seasonal",
                                   params=SEASONAL_START, split=SPLIT_DATE, horizon=horizon,
                                   components=saved_components(model))
    weekdays = [line for line, kinds in RESTRICTED_SERVICE.items() if kinds == ("W",)]
    runs = ~F.col("line").isin(weekdays) | (F.weekday("date") < 5)
    return forecast.with_intervals(scored.where(runs), z)


def run(spark: SparkSession, processed: DataFrame, model: DataFrame, output: str) -> DataFrame:
    """Score, write the predictions table and return it."""
    return versions.replace(predictions(processed, model), output)
