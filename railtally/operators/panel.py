"""Gap-free daily series: panels on a calendar, packed arrays, and coverage.

Observations are aggregated to one row per series and day first, and gaps are
filled from each row's next day, so the facts are read once. A panel's size is
bounded by series times days, never by the number of fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.config import SPLIT_DATE


def calendar_panel(observed: DataFrame, key: str, value: str = "rides") -> DataFrame:
    """Lay one value per (key, date) on a daily calendar from first to last date.

    ``observed`` has one row per (key, date). Days without a row get null: each row is
    followed by the days up to the series' next one.
    """
    next_date = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    rows = observed.select(key, "date", value, F.coalesce(F.date_sub(next_date, 1), "date").alias("until"))
    return rows.select(
        key, F.col("date").alias("observed"), value, F.explode(F.sequence("date", "until")).alias("date")
    ).select(key, "date", F.when(F.col("date") == F.col("observed"), F.col(value)).alias(value))


def daily_panel(line_days: DataFrame) -> DataFrame:
    """Each line's rides per calendar day, summed over day types, null on gaps."""
    per_day = line_days.groupBy("line", "date").agg(F.sum("rides").alias("rides"))
    return calendar_panel(per_day, "line").select("line", "date", "rides")


def station_daily_panel(station_totals: DataFrame) -> DataFrame:
    """Each station's daily total rides on its own calendar, null on gaps."""
    return calendar_panel(station_totals.select("station_id", "date", "rides"),
                          "station_id").select("station_id", "date", "rides")


def pack_series(panel: DataFrame, key: str, value: str = "rides") -> DataFrame:
    """One row per series: its start date and its values in date order.

    Structs of (date, value) are collected and sorted, so gaps stay in place
    as nulls; a series is bounded by its number of calendar days.
    """
    packed = panel.groupBy(key).agg(
        F.min("date").alias("start_date"),
        F.array_sort(F.collect_list(F.struct("date", F.col(value).cast("double").alias("v"))))
        .alias("points"),
    )
    return packed.select(key, "start_date", F.transform("points", lambda p: p["v"]).alias("values"))


def pack_points(observed: DataFrame, key: str, value: str = "rides",
                partitions: int | None = None) -> DataFrame:
    """One row per series from its observed rows, one row per (key, date).

    Columns: ``key``, ``start_date``, ``n_days`` (calendar days from the first
    to the last observed day), ``offsets`` (day offsets of the observations
    from ``start_date``) and ``points`` (their values). This is the calendar
    panel in sparse form: the model kernels fill the gaps, so no calendar is
    built or joined. The rows are hash-spread over a fixed number of
    partitions (default twice the default parallelism) before the grouping,
    which reuses that partitioning; an explicit count keeps AQE from merging
    these small-but-costly rows into one task.
    """
    n = partitions or max(2 * observed.sparkSession.sparkContext.defaultParallelism, 1)
    spread = (observed.select(key, "date", F.col(value).cast("double").alias("v"))
              .repartition(n, key))
    grouped = spread.groupBy(key).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.array_sort(F.collect_list(F.struct("date", "v"))).alias("pts"),
    )
    return grouped.select(
        key, "start_date",
        (F.datediff("end_date", "start_date") + 1).alias("n_days"),
        F.transform("pts", lambda p: F.datediff(p["date"], F.col("start_date"))).alias("offsets"),
        F.transform("pts", lambda p: p["v"]).alias("points"),
    )


def line_points(line_days: DataFrame) -> DataFrame:
    """Each line's daily rides (summed over day types) packed as sparse series."""
    per_day = line_days.groupBy("line", "date").agg(F.sum("rides").alias("rides"))
    return pack_points(per_day, "line")


def series_coverage(panel: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Per line: span, observed days, gaps, and observed days on each side of the split."""
    observed = F.col("rides").isNotNull()
    return panel.groupBy("line").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count("rides").alias("n_observed"),
        F.count(F.when(~observed, 1)).alias("n_gaps"),
        F.count(F.when(observed & (F.col("date") < F.lit(split)), 1)).alias("n_train"),
        F.count(F.when(observed & (F.col("date") >= F.lit(split)), 1)).alias("n_validation"),
    )


# Reference SQL (DuckDB, over views ``station_rides`` and ``stops``).

def _sql_parts():
    from railtally.operators.audit import STATION_DAILY_TOTALS_SQL
    from railtally.operators.splits import PREPROCESS_JOB_SQL
    return PREPROCESS_JOB_SQL, STATION_DAILY_TOTALS_SQL


_PRE, _SDT = _sql_parts()

DAILY_PANEL_SQL = f"""
WITH d AS (SELECT line, date, sum(rides) AS rides FROM ({_PRE}) GROUP BY line, date),
b AS (SELECT line, min(date) AS lo, max(date) AS hi FROM d GROUP BY line),
cal AS (
    SELECT line, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b
)
SELECT cal.line, cal.date, d.rides FROM cal LEFT JOIN d USING (line, date)
"""

PACKED_SERIES_SQL = f"""
SELECT line, min(date) AS start_date, list(rides ORDER BY date) AS "values"
FROM ({DAILY_PANEL_SQL}) GROUP BY line
"""

STATION_DAILY_PANEL_SQL = f"""
WITH d AS (SELECT station_id, date, rides FROM ({_SDT})),
b AS (SELECT station_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY station_id),
cal AS (
    SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
    FROM b
)
SELECT cal.station_id, cal.date, d.rides FROM cal LEFT JOIN d USING (station_id, date)
"""

SERIES_COVERAGE_SQL = f"""
SELECT line, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       count(rides) AS n_observed, count(*) - count(rides) AS n_gaps,
       count(rides) FILTER (WHERE date < DATE '2019-01-01') AS n_train,
       count(rides) FILTER (WHERE date >= DATE '2019-01-01') AS n_validation
FROM ({DAILY_PANEL_SQL}) GROUP BY line
"""

_TERMS = ",\n       ".join(
    f"{fn}(2 * pi() * {k} * t / {period}) AS {name}_{fn}_{k}"
    for name, period, harmonics in (("week", 7.0, 3), ("year", 365.25, 8))
    for k in range(1, harmonics + 1)
    for fn in ("sin", "cos")
)

SEASONAL_TERMS_SQL = f"""
SELECT date,
       {_TERMS}
FROM (SELECT DISTINCT date, CAST(date - DATE '1970-01-01' AS DOUBLE) AS t FROM ({DAILY_PANEL_SQL}))
"""
