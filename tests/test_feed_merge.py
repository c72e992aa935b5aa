"""Fetches that span batches, days emptied by a restatement, and joins with a busy station."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from railtally.operators import panel, stops
from railtally.operators.allocation import line_daily_ridership, parse_ride_dates
from tests.conftest import assert_same_rows, spark_rows
from tests.fixtures import STATION, rides_df, stops_df
from tests.test_feed import page_rows

AT = dt.datetime(2019, 1, 3, 6, 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_busy_station_spreads_over_the_join(spark, how):
    days = [(STATION + (k % 10 == 0), "Busy", f"{1 + k // 28}/{1 + k % 28}/2019", "W", k) for k in range(300)]
    rides = parse_ride_dates(rides_df(spark, days))
    clean = stops.clean_stops(stops_df(spark))
    bridge = stops.service_bridge(clean)
    joined = stops.join_bridge(rides, bridge, clean, how, max_stops=0)
    assert_same_rows(joined, spark_rows(stops.join_bridge(rides, bridge, clean, how)))
    parts = rides.where(f"station_id = {STATION}").select(F.pmod(F.hash("date"), F.lit(64)))
    assert parts.distinct().count() > 32
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString().split("Join")[0]


def test_panel_reads_its_facts_once(spark, sf0001):
    rides = spark.read.parquet(f"{sf0001}/station_rides.parquet")
    days = panel.daily_panel(line_daily_ridership(rides, stops.clean_stops(stops_df(spark))))
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("station_rides.parquet") == 1
