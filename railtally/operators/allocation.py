"""Allocation of station rides to lines.

Each station-day's rides are shared evenly among the lines running at the
station that day, then summed per date, day type and line:

    rides(d, k, line) = sum over stations s with line in L(s, k) of rides(s, d, k) / |L(s, k)|

The ride facts join the compact per-station bridge (one row per station, with
its line array) before any fan-out, so the join moves one row per fact; the
per-line rows appear afterwards through a narrow ``explode``. The bridge is
broadcast only when the stop list's row count proves it small; otherwise the
join also uses a part of the day as key, so a busy station's rows spread over
many tasks (``stops.join_bridge``). The final sum is a partial-then-final hash
aggregate, so the hub's many partial rows are combined map-side before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.config import EXPRESS_MASKS, LINES, RESTRICTED_SERVICE
from railtally.functions.dates import parse_date
from railtally.operators.stops import (
    STATION_LINES_SQL, join_bridge, lines_running_on, service_bridge, station_bridge,
)


def parse_ride_dates(rides: DataFrame) -> DataFrame:
    """Ridership with ``date`` parsed to a date; bad date text fails the job.

    Tables whose ``date`` is already a date pass through unchanged.
    """
    if dict(rides.dtypes).get("date") == "date":
        return rides
    return rides.withColumn("date", parse_date(F.col("date")))


def _joined(rides: DataFrame, clean_stops: DataFrame, lines: Sequence[str],
            service: Mapping[str, Sequence[str]], express_masks: Mapping[str, str]) -> DataFrame:
    bridge = service_bridge(clean_stops, lines, service, express_masks)
    joined = join_bridge(parse_ride_dates(rides), bridge, clean_stops)
    return joined.withColumn("running", lines_running_on(F.col("daytype"), service))


def station_line_days(rides: DataFrame, clean_stops: DataFrame,
                      lines: Sequence[str] = LINES,
                      service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE,
                      express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """Each station-day once per line running there, with the sharing count."""
    joined = _joined(rides, clean_stops, lines, service, express_masks)
    return joined.select(
        "station_id", "stationname", "date", "daytype", "rides",
        "station_name", "station_descriptive_name", "map_id",
        F.explode("running").alias("line"),
        F.size("running").cast("bigint").alias("n_lines"),
    )


def station_line_shares(rides: DataFrame, clean_stops: DataFrame,
                        lines: Sequence[str] = LINES,
                        service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE,
                        express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """Each station-day-line row with its even share of the station's rides."""
    joined = _joined(rides, clean_stops, lines, service, express_masks)
    return joined.select(
        "station_id", "date", "daytype",
        F.explode("running").alias("line"),
        (F.col("rides").cast("double") / F.size("running")).alias("share"),
    )


def line_daily_ridership(rides: DataFrame, clean_stops: DataFrame,
                         lines: Sequence[str] = LINES,
                         service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE,
                         express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """Daily rides per line: shares summed by date, day type and line.

    Rows with a null date or day type are left out before the join; a group
    whose shares are all null sums to 0.
    """
    kept = rides.where(F.col("date").isNotNull() & F.col("daytype").isNotNull())
    shares = station_line_shares(kept, clean_stops, lines, service, express_masks)
    return (shares.groupBy("date", "daytype", "line")
            .agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("rides")))


def line_share_changes(rides: DataFrame, clean_stops: DataFrame, **kwargs) -> DataFrame:
    """Per line and month, its rides and the share of them that stations with several lines gave.

    ``junction_share`` tells how much of a line's total rests on the even split. A row counts
    as a junction's when two or more lines run there that day. The share is null without rides.
    """
    kept = rides.where(F.col("date").isNotNull() & F.col("daytype").isNotNull())
    part = F.col("rides").cast("double") / F.col("n_lines")
    sums = (station_line_days(kept, clean_stops, **kwargs)
            .groupBy("line", F.trunc("date", "month").alias("month"))
            .agg(F.coalesce(F.sum(part), F.lit(0.0)).alias("rides"),
                 F.coalesce(F.sum(F.when(F.col("n_lines") >= 2, part)), F.lit(0.0)).alias("junction_rides")))
    return sums.withColumn("junction_share", F.when(F.col("rides") != 0, F.col("junction_rides") / F.col("rides")))


def express_stations(rides: DataFrame, clean_stops: DataFrame,
                     express_line: str = "purple_express",
                     lines: Sequence[str] = LINES,
                     express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """Ridership stations served by the express line.

    Computed as a semi join of the distinct stations (pre-aggregated per
    partition) with the express stations of the bridge.
    """
    bridge = (station_bridge(clean_stops, lines, express_masks)
              .where(F.array_contains("lines", express_line)).select("map_id"))
    ids = rides.select("station_id").distinct()
    return ids.join(bridge, ids["station_id"] == bridge["map_id"], "left_semi")


# Reference SQL (DuckDB, over views ``station_rides`` and ``stops``). It states
# the express rule directly as subtract-one-and-drop, which the
# operators above express through per-day running-line arrays.

PARSE_DATE_SQL = """CASE
    WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00\\.000)?')
        THEN CAST(try_strptime(left({c}, 10), '%Y-%m-%d') AS DATE)
END"""

PARSED_RIDES_SQL = f"""
SELECT station_id, stationname, {PARSE_DATE_SQL.format(c='date')} AS date, daytype, rides
FROM station_rides
"""

STATION_LINE_DAYS_SQL = f"""
WITH bridge AS ({STATION_LINES_SQL}),
marked AS (
    SELECT *, bool_or(line = 'purple_express') OVER (PARTITION BY map_id) AS has_express
    FROM bridge
),
rides AS ({PARSED_RIDES_SQL})
SELECT r.station_id, r.stationname, r.date, r.daytype, r.rides,
       b.station_name, b.station_descriptive_name, b.map_id, b.line,
       CASE WHEN r.daytype IS DISTINCT FROM 'W' AND b.has_express
            THEN b.n_lines - 1 ELSE b.n_lines END AS n_lines
FROM rides r JOIN marked b ON r.station_id = b.map_id
WHERE NOT (r.daytype IS DISTINCT FROM 'W' AND b.line = 'purple_express')
"""

STATION_LINE_SHARES_SQL = f"""
SELECT station_id, date, daytype, line, CAST(rides AS DOUBLE) / n_lines AS share
FROM ({STATION_LINE_DAYS_SQL})
"""

LINE_DAILY_RIDERSHIP_SQL = f"""
SELECT date, daytype, line, coalesce(sum(share), 0.0) AS rides
FROM ({STATION_LINE_SHARES_SQL})
WHERE date IS NOT NULL AND daytype IS NOT NULL
GROUP BY date, daytype, line
"""

LINE_SHARE_CHANGES_SQL = f"""
SELECT *, CASE WHEN rides <> 0 THEN junction_rides / rides END AS junction_share
FROM (
    SELECT line, CAST(date_trunc('month', date) AS DATE) AS month,
           coalesce(sum(CAST(rides AS DOUBLE) / n_lines), 0.0) AS rides,
           coalesce(sum(CAST(rides AS DOUBLE) / n_lines) FILTER (WHERE n_lines >= 2), 0.0) AS junction_rides
    FROM ({STATION_LINE_DAYS_SQL})
    WHERE date IS NOT NULL AND daytype IS NOT NULL
    GROUP BY ALL)
"""

EXPRESS_STATIONS_SQL = f"""
SELECT DISTINCT r.station_id
FROM station_rides r
JOIN ({STATION_LINES_SQL}) b ON r.station_id = b.map_id AND b.line = 'purple_express'
"""
