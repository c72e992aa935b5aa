"""Rolling backtest: forecasts from past days, made as if nothing later were known.

The saved model is fitted before the first origin. For each origin, every line's series is
cut off there and forecast four weeks ahead, beside a naive forecast that repeats the latest
ride count of the same weekday.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators import forecast
from railtally.plans.fit import SEASONAL_START, saved_components
from railtally.plans.predict import packed_with_model

#: The first day of each month of the year after the default split.
ORIGINS = [dt.date(2019, month, 1) for month in range(1, 13)]


def rolling_backtest(processed: DataFrame, model: DataFrame, origins: Sequence[dt.date] = ORIGINS,
                     horizon: int = 28, z: float = 1.96) -> DataFrame:
    """One row per line, origin and day with rides, up to ``horizon`` days from the origin on.

    ``horizon`` counts from 1, the origin itself. ``model`` must come from days before the
    first origin. Days without an earlier ride count of the same weekday are left out.
    """
    all_origins = F.array(*[F.lit(day) for day in origins])
    days = (processed.groupBy("line", "date").agg(F.sum("rides").alias("rides")).where(F.col("rides").isNotNull()))

    # A packed series is one row per line, so repeating it per origin stays small.
    known = F.size(F.filter("offsets", lambda day: day < F.col("n_days")))
    series = (packed_with_model(processed, model).withColumn("origin", F.explode(all_origins))
              .withColumn("n_days", F.datediff("origin", "start_date")).where(F.col("n_days") > 0)
              .withColumn("known", known)
              .withColumns({name: F.slice(name, F.lit(1), F.col("known")) for name in ("offsets", "points")}))
    scored = forecast.score_series(series, "line", "seasonal", params=SEASONAL_START, split=None, horizon=horizon,
                                   components=saved_components(model))
    forecasts = forecast.with_intervals(scored, z).withColumn("origin", F.date_sub("date", F.col("horizon") - 1))

    earlier = F.explode(F.filter(all_origins, lambda origin: origin > F.col("date"))).alias("origin")
    naive = (days.select("line", "date", "rides", F.weekday("date").alias("weekday"), earlier)
             .groupBy("line", "origin", "weekday").agg(F.max_by("rides", "date").alias("naive")))
    return (forecasts.join(days.withColumnRenamed("rides", "actual"), ["line", "date"])
            .withColumn("weekday", F.weekday("date")).join(naive, ["line", "origin", "weekday"])
            .select("line", "origin", "date", "horizon", "actual", "naive", "pred_mean", "lower", "upper"))
