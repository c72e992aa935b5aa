import pytest
from pyspark.sql import functions as F

from railtally.operators import allocation
from railtally.operators.stops import clean_stops
from tests.fixtures import (
    EXPECTED_LINE_DAYS, STATION, example_rides, rides_df, stops_df,
)


@pytest.fixture()
def stops(spark):
    return clean_stops(stops_df(spark))


def test_worked_example_line_days(spark, stops):
    got = {(r.date, r.daytype, r.line): r.rides
           for r in allocation.line_daily_ridership(example_rides(spark), stops).collect()}
    assert got.keys() == EXPECTED_LINE_DAYS.keys()
    for key, value in EXPECTED_LINE_DAYS.items():
        assert got[key] == pytest.approx(value)


def test_station_line_days_n_lines_and_express_rule(spark, stops):
    rows = allocation.station_line_days(example_rides(spark), stops).collect()
    assert all(r.n_lines >= 1 for r in rows)
    off = {(r.map_id, r.line): r.n_lines for r in rows if r.daytype == "U"}
    assert (STATION + 3, "purple_express") not in off
    assert off[(STATION + 3, "red")] == 2
    assert not any(r.map_id == STATION + 6 and r.daytype == "U" for r in rows)


def test_null_rides_sum_to_zero_and_repeats_add(spark, stops):
    rides = rides_df(spark, [
        (STATION, "s", "12/31/2018", "W", None),
        (STATION + 1, "s", "12/31/2018", "W", 10),
        (STATION + 1, "s", "12/31/2018", "W", 10),
    ])
    got = {r.line: r.rides for r in allocation.line_daily_ridership(rides, stops).collect()}
    assert got["red"] == 0.0
    assert got["blue"] == pytest.approx(10.0)


def test_result_independent_of_row_order_and_partitions(spark, stops):
    rides = example_rides(spark)
    a = allocation.line_daily_ridership(rides, stops).collect()
    b = allocation.line_daily_ridership(rides.repartition(7).orderBy(F.rand(3)), stops).collect()
    def key(r):
        return (r.date, r.daytype, r.line)

    assert [(key(r), round(r.rides, 9)) for r in sorted(a, key=key)] == \
           [(key(r), round(r.rides, 9)) for r in sorted(b, key=key)]


def test_shares_add_up_to_rides(spark, stops):
    shares = allocation.station_line_shares(example_rides(spark), stops)
    sums = shares.groupBy("station_id", "date").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(60.0) for r in sums)


def test_express_stations(spark, stops):
    ids = {r.station_id for r in allocation.express_stations(example_rides(spark), stops).collect()}
    assert ids == {STATION + 3, STATION + 4, STATION + 6, STATION + 7}
