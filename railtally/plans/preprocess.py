"""Preprocess job: the processed line-day table, labelled train or validation.

One lazy plan from the raw ridership and stop tables to a versioned table
partitioned by ``dataset``, so the fit job's read of the training rows prunes
the validation partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtally import schemas
from railtally.config import CUTOFF_DATE, REQUIRED_RIDERSHIP_COLUMNS, SPLIT_DATE
from railtally.functions.checks import require_columns
from railtally.operators.allocation import line_daily_ridership
from railtally.operators.splits import before_cutoff, label_split
from railtally.operators.stops import clean_stops
from railtally.sources import versions
from railtally.sources.tables import conform


def processed_rows(raw_rides: DataFrame, raw_stops: DataFrame,
                   split: dt.date = SPLIT_DATE, cutoff: dt.date | None = CUTOFF_DATE,
                   required: Sequence[str] = REQUIRED_RIDERSHIP_COLUMNS) -> DataFrame:
    """Labelled line-day rows before the cutoff; fails first if columns are missing."""
    require_columns(raw_rides, required)
    rides = conform(raw_rides, schemas.STATION_RIDES)
    stops = clean_stops(conform(raw_stops, schemas.STOPS))
    line_days = before_cutoff(line_daily_ridership(rides, stops), cutoff)
    return label_split(line_days, split).select("date", "daytype", "line", "rides", "dataset")


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """The processed table in its column order."""
    return versions.read_version(spark, path).select("date", "daytype", "line", "rides", "dataset")


def run(spark: SparkSession, raw_rides: DataFrame, raw_stops: DataFrame, output: str,
        split: dt.date = SPLIT_DATE, cutoff: dt.date | None = CUTOFF_DATE) -> DataFrame:
    """Build the processed table, replace the one at ``output`` and return it."""
    versions.write_version(processed_rows(raw_rides, raw_stops, split, cutoff), output, "dataset")
    return read_processed(spark, output)
