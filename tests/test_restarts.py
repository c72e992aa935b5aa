"""Replacing stored tables: in place, after a stop, and for stations or lines the training year lacks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railtally import datasets
from railtally.functions.dates import try_parse_date
from railtally.operators.stops import clean_stops
from railtally.session import run_folder
from railtally.sources import versions


def test_failed_replacement_leaves_the_old_version(spark):
    table = run_folder(spark, "test-version")
    versions.write_version(spark.range(5), table)
    with pytest.raises(Exception):
        versions.write_version(spark.range(3).select(F.raise_error(F.lit("stop")).cast("bigint").alias("id")), table)
    assert versions.read_version(spark, table).count() == 5


def test_text_ending_in_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2018-12-31\n",), ("12/31/2018\n",), ("12/31/2018",)], "d string")
    assert [r[0] for r in rows.select(try_parse_date(F.col("d"))).collect()] == [None, None, dt.date(2018, 12, 31)]


def test_every_station_has_training_days(spark, sf0001):
    totals = datasets.station_daily_totals(spark, sf0001)
    days = datasets.stations_training_days(totals)
    assert days.select("station_id").distinct().count() == totals.select("station_id").distinct().count()
    assert days.count() == days.select("station_id", "date").distinct().count()
