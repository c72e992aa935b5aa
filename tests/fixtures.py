"""Small hand-built tables for the tests.

The stations, names and counts are made up for the tests. Ten kinds of
station, each with a north and a south stop, cover the line rules: identical
stops, junctions whose directions differ, express stops masked by the local
purple line, express-only stations, stations without lines and a station
missing from the stop list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from railtally import schemas

FLAGS = ("red", "blue", "g", "brn", "p", "pexp", "y", "pnk", "o")

# Kind -> (north stop flags, south stop flags); kind 9 has no stop rows.
KINDS = {
    0: ({"red"}, {"red"}),
    1: ({"blue", "pnk"}, {"blue"}),
    2: ({"p", "pexp"}, {"p", "pexp"}),
    3: ({"red", "brn", "pexp"}, {"red", "brn", "pexp"}),
    4: ({"g", "pexp", "pnk", "o"}, {"g", "brn"}),
    5: ({"red", "p", "pexp", "y"}, {"red", "p", "pexp", "y"}),
    6: ({"pexp"}, {"pexp"}),
    7: ({"p", "pexp"}, {"pexp"}),
    8: (set(), set()),
}

STATION = 1000  # station key of kind k is STATION + k


def stop_rows() -> list[tuple]:
    rows = []
    for kind, (north, south) in KINDS.items():
        key = STATION + kind
        for direction, flags in (("N", north), ("S", south)):
            name = f"Station {kind}"
            desc = f"Station {kind} (Lines)"
            if kind == 0:
                name, desc = "Dan Ryan", "Dan Ryan (Red Line)"
                if direction == "N":
                    name, desc = "Ran Ryan", "Ran  Ryan (Red Line)"
            rows.append((key * 10 + (direction == "S"), direction, f"{name} ({direction})", name,
                         desc, key, True, *[f in flags for f in FLAGS], "(0.0, 0.0)"))
    return rows


def stops_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else stop_rows(), schemas.STOPS)


def rides_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.STATION_RIDES)


def example_rides(spark: SparkSession) -> DataFrame:
    """60 rides at every station kind (0..9) on a weekday and on a holiday."""
    rows = []
    for kind in range(10):
        rows.append((STATION + kind, f"Station {kind}", "12/31/2018", "W", 60))
        rows.append((STATION + kind, f"Station {kind}", "1/1/2019", "U", 60))
    return rides_df(spark, rows)


D1, D2 = dt.date(2018, 12, 31), dt.date(2019, 1, 1)

# Expected daily rides per line for the example.
EXPECTED_LINE_DAYS = {
    (D1, "W", "red"): 100, (D1, "W", "blue"): 30, (D1, "W", "green"): 12,
    (D1, "W", "brown"): 32, (D1, "W", "purple"): 110, (D1, "W", "purple_express"): 122,
    (D1, "W", "yellow"): 20, (D1, "W", "pink"): 42, (D1, "W", "orange"): 12,
    (D2, "U", "red"): 110, (D2, "U", "blue"): 30, (D2, "U", "green"): 15,
    (D2, "U", "brown"): 45, (D2, "U", "purple"): 140,
    (D2, "U", "yellow"): 20, (D2, "U", "pink"): 45, (D2, "U", "orange"): 15,
}
