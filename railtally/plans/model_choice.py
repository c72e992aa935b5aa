"""Choice of the series model's components by their error on days they were not fitted on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.config import SPLIT_DATE
from railtally.functions.seasonal import SEASONS
from railtally.operators.statespace import Components
from railtally.plans import fit, predict

#: All parts, all but one of them, and seasons as long as their hours read as days.
CANDIDATES = {
    "full": Components(),
    "no_year": Components(seasons=SEASONS[:1]),
    "no_trend": Components(trend=False),
    "literal": Components(seasons=tuple((name, 24 * period, harmonics) for name, period, harmonics in SEASONS)),
}


def run(spark: SparkSession, processed: DataFrame, root: str, candidates: Mapping[str, Components] = CANDIDATES,
        split: dt.date = SPLIT_DATE) -> DataFrame:
    """Fit, save, reload and test every candidate; return all their predictions from ``split`` on.

    Each model is a table ``root``/name with its parameters and components. ``chosen`` is true
    for the candidate of smallest mean absolute error, the first by name among equals. Lines
    without rides before ``split`` are left out.
    """
    with ThreadPoolExecutor(len(candidates)) as pool:
        fits = [pool.submit(fit.run, spark, processed, f"{root}/{name}", split, components=parts) for name, parts in candidates.items()]
        for done in fits:
            done.result()
    known = processed.where((F.col("date") < F.lit(split)) & F.col("rides").isNotNull()).select("line").distinct()
    rows = None
    for name in candidates:
        predicted = predict.predictions(processed, fit.load_model(spark, f"{root}/{name}")).where(F.col("date") >= F.lit(split))
        predicted = predicted.select(F.lit(name).alias("spec"), "line", "date", "actual", "pred_mean", "lower", "upper")
        rows = predicted if rows is None else rows.unionByName(predicted)
    rows = rows.join(known, "line", "left_semi")
    errors = rows.groupBy("spec").agg(F.avg(F.abs(F.col("actual") - F.col("pred_mean"))).alias("error"))
    best = errors.agg(F.min(F.struct("error", "spec")).alias("best")).select(F.col("best.spec").alias("spec"), F.lit(True).alias("chosen"))
    return rows.join(best, "spec", "left").select(
        "spec", "line", "date", "actual", "pred_mean", "lower", "upper", F.coalesce("chosen", F.lit(False)).alias("chosen"))
