"""Which lines served a station on which days, and rides allocated by that.

The stop list is a snapshot of today. The stop history holds dated versions of each
stop's line flags, so rides of any day can be split over the lines of that day, also at
stations that have closed since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.config import EXPRESS_MASKS, LINES, RESTRICTED_SERVICE
from railtally.operators.allocation import parse_ride_dates
from railtally.operators.stops import add_running_lines, clean_stops, join_bridge, lines_array, lines_running_on

#: End of runs that have not ended, while they are compared.
_OPEN = dt.date(9999, 12, 31)


def station_line_history(history: DataFrame, lines: Sequence[str] = LINES,
                         express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """One row per station, line and longest unbroken run of days with that service.

    ``valid_to`` is the first day after the run, null while it lasts. A version of a stop
    holds until the stop's next one; a station has a line while any of its stops has it.
    Repeated rows count once, null flags are false, and an express line counts only where
    the same version lacks its base line.
    """
    served = [(F.col(line) & ~F.col(express_masks[line])).alias(line) if line in express_masks else F.col(line)
              for line in lines]
    versions = clean_stops(history).select("stop_id", "map_id", "valid_from", *served).distinct()
    next_version = F.lead("valid_from").over(Window.partitionBy("stop_id").orderBy("valid_from"))
    spans = (versions.select("map_id", "valid_from", F.coalesce(next_version, F.lit(_OPEN)).alias("valid_to"),
                             lines_array(lines).alias("lines"))
             .where(F.col("valid_from") < F.col("valid_to"))
             .select("map_id", F.explode("lines").alias("line"), "valid_from", "valid_to"))

    # Spans of one station and line that overlap or touch are one run.
    in_order = Window.partitionBy("map_id", "line").orderBy("valid_from", "valid_to")
    covered_to = F.max("valid_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(covered_to.isNull() | (F.col("valid_from") > covered_to), 1).otherwise(0)
    runs = (spans.withColumn("starts", starts)
            .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("map_id", "line", "run")
            .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")))
    return runs.select("map_id", "line", "valid_from", F.nullif(F.col("valid_to"), F.lit(_OPEN)).alias("valid_to"))


def service_periods(history: DataFrame, lines: Sequence[str] = LINES,
                    express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """Per station, each span of days with the same lines: map_id, first_day, end_day and ``lines``.

    ``end_day`` is the first day after the span, null while it lasts. Days without a line are in no span. Spans
    begin on days of versions, so there are at most as many as rows in ``history``.
    """
    run = F.struct("line", "valid_from", "valid_to")
    stations = station_line_history(history, lines, express_masks).groupBy("map_id").agg(F.collect_list(run).alias("runs"))
    days = F.array_sort(F.array_distinct(F.array_compact(F.concat("runs.valid_from", "runs.valid_to"))))
    served = F.filter("runs", lambda run: (run["valid_from"] <= F.col("first_day"))
                      & (run["valid_to"].isNull() | (F.col("first_day") < run["valid_to"])))
    return (stations.withColumn("days", days).select("map_id", "runs", "days", F.posexplode("days").alias("k", "first_day"))
            .select("map_id", "first_day", F.get("days", F.col("k") + 1).alias("end_day"), served["line"].alias("lines"))
            .where(F.size("lines") > 0))


def dated_line_ridership(rides: DataFrame, history: DataFrame, lines: Sequence[str] = LINES,
                         service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE,
                         express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """Daily rides per line, each station's rides split over the lines it had on that very day.

    The spans of each station's service go to the rides, as in ``stops.join_bridge``. So only sums
    per date, day type and line are shuffled, not a row for each station and day.
    """
    kept = rides.where(F.col("date").isNotNull() & F.col("daytype").isNotNull())
    facts = parse_ride_dates(kept.select("station_id", "date", "daytype", "rides"))
    periods = add_running_lines(service_periods(history, lines, express_masks), service).drop("lines")
    return (join_bridge(facts, periods, history)
            .where((F.col("first_day") <= F.col("date")) & (F.col("end_day").isNull() | (F.col("date") < F.col("end_day"))))
            .withColumn("running", lines_running_on(F.col("daytype"), service))
            .select("date", "daytype", F.explode("running").alias("line"),
                    (F.col("rides").cast("double") / F.size("running")).alias("part"))
            .groupBy("date", "daytype", "line").agg(F.coalesce(F.sum("part"), F.lit(0.0)).alias("rides")))


# Reference SQL (DuckDB, over views ``stop_history``, ``station_rides`` and ``feed_pages``).
# It looks at every day on which any stop of a station changes, rather than merging spans.

STATION_LINE_HISTORY_SQL = """
WITH flags AS (
    SELECT DISTINCT stop_id, map_id, valid_from,
           coalesce(red, false) AS red, coalesce(blue, false) AS blue, coalesce(g, false) AS green,
           coalesce(brn, false) AS brown, coalesce(p, false) AS purple,
           coalesce(pexp, false) AND NOT coalesce(p, false) AS purple_express,
           coalesce(y, false) AS yellow, coalesce(pnk, false) AS pink, coalesce(o, false) AS orange
    FROM stop_history),
long AS (UNPIVOT flags ON red, blue, green, brown, purple, purple_express, yellow, pink, orange
         INTO NAME line VALUE served),
changes AS (SELECT DISTINCT map_id, valid_from AS day FROM flags
            UNION SELECT DISTINCT a.map_id, b.valid_from FROM flags a JOIN flags b USING (stop_id)),
in_force AS (
    SELECT c.map_id, c.day, s.stop_id, max(f.valid_from) AS valid_from
    FROM changes c
    JOIN (SELECT DISTINCT map_id, stop_id FROM flags) s USING (map_id)
    JOIN flags f ON f.stop_id = s.stop_id AND f.valid_from <= c.day
    GROUP BY ALL),
states AS (
    SELECT i.map_id, l.line, i.day, bool_or(l.served) AS served
    FROM in_force i JOIN long l ON l.stop_id = i.stop_id AND l.valid_from = i.valid_from AND l.map_id = i.map_id
    GROUP BY ALL),
turns AS (
    SELECT * FROM (SELECT *, lag(served, 1, false) OVER (PARTITION BY map_id, line ORDER BY day) AS before FROM states)
    WHERE served <> before)
SELECT map_id, line, valid_from, valid_to FROM (
    SELECT map_id, line, day AS valid_from, served,
           lead(day) OVER (PARTITION BY map_id, line ORDER BY day) AS valid_to
    FROM turns)
WHERE served
"""


def _dated_sql() -> str:
    from railtally.operators.feed_history import RIDERSHIP_UPSERT_SQL
    return f"""
WITH merged_rides AS ({RIDERSHIP_UPSERT_SQL}),
numbered AS (SELECT row_number() OVER () AS n, * FROM merged_rides WHERE date IS NOT NULL AND daytype IS NOT NULL),
runs AS ({STATION_LINE_HISTORY_SQL}),
served AS (
    SELECT r.n, r.date, r.daytype, r.rides, h.line, count(*) OVER (PARTITION BY r.n) AS n_lines
    FROM numbered r JOIN runs h
      ON h.map_id = r.station_id AND h.valid_from <= r.date AND (h.valid_to IS NULL OR r.date < h.valid_to)
    WHERE r.daytype = 'W' OR h.line <> 'purple_express')
SELECT date, daytype, line, coalesce(sum(CAST(rides AS DOUBLE) / n_lines), 0.0) AS rides
FROM served GROUP BY date, daytype, line
"""


DATED_LINE_RIDERSHIP_SQL = _dated_sql()
