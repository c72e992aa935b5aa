"""Rides split over the lines that a station had on the day, with made-up stations."""

import datetime as dt

import pytest

from railtally.config import FLAG_TO_LINE
from railtally.operators.service_history import dated_line_ridership
from tests.fixtures import rides_df


def _history(spark, versions):
    schema = "stop_id bigint, map_id bigint, valid_from date, " + ", ".join(f"{flag} boolean" for flag in FLAG_TO_LINE)
    return spark.createDataFrame([(stop, station, dt.date.fromisoformat(day), *(flag in flags for flag in FLAG_TO_LINE))
                                  for stop, station, day, flags in versions], schema)


def test_only_line_sums_are_shuffled_from_the_rides(spark, capsys):
    history = _history(spark, [(1, 7, "2019-01-02", {"red", "pexp"}), (2, 7, "2019-01-04", {"blue"}),
                               (1, 7, "2019-01-05", set()), (2, 7, "2019-01-06", set()), (1, 7, "2019-01-08", {"red"})])
    rides = rides_df(spark, [(7, "s", f"2019-01-0{day}", "U" if day == 8 else "W", rides)
                             for day in range(1, 9) for rides in (6, 12)] + [(8, "s", "2019-01-04", "W", 5)])
    result = dated_line_ridership(rides, history)
    result.explain()
    assert "hashpartitioning(station_id" not in capsys.readouterr().out
    got = {(r.date.day, r.line): r.rides for r in result.collect()}
    assert got == pytest.approx({(2, "red"): 9, (2, "purple_express"): 9, (3, "red"): 9, (3, "purple_express"): 9,
                                 (4, "red"): 6, (4, "blue"): 6, (4, "purple_express"): 6, (5, "blue"): 18, (8, "red"): 18})
