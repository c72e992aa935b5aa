"""Time-based cutoffs, train/validation labels and slices of line-day tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.config import CUTOFF_DATE, LINES, LOOKBACK_MONTHS, SPLIT_DATE


def before_cutoff(line_days: DataFrame, cutoff: dt.date | None = CUTOFF_DATE) -> DataFrame:
    """Rows dated strictly before ``cutoff``; all rows when it is None."""
    if cutoff is None:
        return line_days
    return line_days.where(F.col("date") < F.lit(cutoff))


def label_split(line_days: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Add ``dataset``: 'validation' on or after ``split``, else 'train'."""
    return line_days.withColumn(
        "dataset", F.when(F.col("date") >= F.lit(split), "validation").otherwise("train"))


def training_window(processed: DataFrame, split: dt.date = SPLIT_DATE,
                    lookback_months: int | None = LOOKBACK_MONTHS) -> DataFrame:
    """Train rows from ``lookback_months`` calendar months before the split on."""
    rows = processed.where(F.col("dataset") == "train")
    if lookback_months is not None:
        rows = rows.where(F.col("date") >= F.add_months(F.lit(split), -lookback_months))
    return rows.select("date", "daytype", "line", "rides")


def series_slice(line_days: DataFrame, lines: Sequence[str] = LINES,
                 start: dt.date = dt.date(2017, 1, 1),
                 end: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Rows of the chosen lines over the half-open range [start, end), as chart data."""
    return (line_days
            .where(F.col("line").isin(list(lines))
                   & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
            .select("line", "date", "daytype", "rides")
            .orderBy("line", "date", "daytype"))


# Reference SQL (DuckDB, over views ``station_rides`` and ``stops``).

def _ldr_sql() -> str:
    from railtally.operators.allocation import LINE_DAILY_RIDERSHIP_SQL
    return LINE_DAILY_RIDERSHIP_SQL


TEMPORAL_SPLIT_SQL = f"""
SELECT date, daytype, line, rides,
       CASE WHEN date >= DATE '2019-01-01' THEN 'validation' ELSE 'train' END AS dataset
FROM ({_ldr_sql()})
"""

PREPROCESS_JOB_SQL = f"""
SELECT * FROM ({TEMPORAL_SPLIT_SQL}) WHERE date < DATE '2020-01-01'
"""

TRAINING_WINDOW_SQL = f"""
SELECT date, daytype, line, rides FROM ({PREPROCESS_JOB_SQL})
WHERE dataset = 'train' AND date >= DATE '2018-01-01'
"""

SERIES_SLICE_SQL = f"""
SELECT line, date, daytype, rides FROM ({_ldr_sql()})
WHERE date >= DATE '2017-01-01' AND date < DATE '2020-01-01'
ORDER BY line, date, daytype
"""
