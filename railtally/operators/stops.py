"""The stop list and the station-line bridge built from it.

The bridge is keyed by station (``map_id``) and is small next to the ride
facts: its size grows with the number of stations, not with days or rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import (
    BROADCAST_MAX_STOPS, EXPRESS_MASKS, FLAG_TO_LINE, LINES, NAME_CORRECTIONS, RESTRICTED_SERVICE,
)
from railtally.functions.text import apply_corrections, collapse_double_spaces


def clean_stops(stops: DataFrame,
                flag_to_line: Mapping[str, str] = FLAG_TO_LINE,
                corrections: Iterable[tuple[str, str]] = NAME_CORRECTIONS) -> DataFrame:
    """Normalize the stop list, keeping every row and column.

    Column names are lower-cased, flag columns take line names and null flags
    become false. The descriptive name has double spaces collapsed once, then
    both name columns get the ordered text corrections.
    """
    corrections = tuple(corrections)
    out = []
    for name in stops.columns:
        lower = name.lower()
        c = F.col(f"`{name}`")
        if lower in flag_to_line:
            out.append(F.coalesce(c.cast("boolean"), F.lit(False)).alias(flag_to_line[lower]))
        elif lower == "station_descriptive_name":
            out.append(apply_corrections(collapse_double_spaces(c), corrections).alias(lower))
        elif lower == "station_name":
            out.append(apply_corrections(c, corrections).alias(lower))
        else:
            out.append(c.alias(lower))
    return stops.select(out)


def station_flags(clean: DataFrame, lines: Sequence[str] = LINES,
                  express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """One row per station: a line is true when any of its stops has it.

    An express flag counts at a stop only when the stop is not on the express's
    base line; this masking happens per stop, before the OR across stops.
    """
    per_stop = [
        (F.col(line) & ~F.col(express_masks[line])).alias(line) if line in express_masks
        else F.col(line)
        for line in lines
    ]
    return (clean.select("map_id", *per_stop)
            .groupBy("map_id")
            .agg(*[F.bool_or(line).alias(line) for line in lines]))


def station_names(clean: DataFrame) -> DataFrame:
    """One (station_name, station_descriptive_name) pair per station.

    The least pair by station_name then descriptive name, by code point with
    nulls last, so differing spellings of one station cannot split it.
    """
    name, desc = F.col("station_name"), F.col("station_descriptive_name")
    order_key = F.struct(name.isNull(), name, desc.isNull(), desc)
    best = F.min_by(F.struct(name.alias("station_name"), desc.alias("station_descriptive_name")),
                    order_key)
    return (clean.groupBy("map_id").agg(best.alias("pair"))
            .select("map_id", "pair.station_name", "pair.station_descriptive_name"))


def lines_array(lines: Sequence[str] = LINES) -> Column:
    """The true flag columns of a row as an array of line names, in line order."""
    return F.filter(F.array(*[F.when(F.col(line), F.lit(line)) for line in lines]),
                    lambda x: x.isNotNull())


def station_bridge(clean: DataFrame, lines: Sequence[str] = LINES,
                   express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """Compact bridge: one row per station with its names and its line array.

    Stations with no true flag keep an empty array, which lets callers tell a
    known station without lines from an unknown one.
    """
    flags = station_flags(clean, lines, express_masks)
    return (flags.join(station_names(clean), "map_id")
            .select("map_id", "station_name", "station_descriptive_name",
                    lines_array(lines).alias("lines")))


def station_lines(clean: DataFrame, lines: Sequence[str] = LINES,
                  express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """One row per (station, line serving it) with the station's line count."""
    bridge = station_bridge(clean, lines, express_masks)
    return bridge.select(
        "station_name", "station_descriptive_name", "map_id",
        F.explode("lines").alias("line"),
        F.size("lines").cast("bigint").alias("n_lines"),
    )


def runs_on(line: Column, daytype: Column,
            service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE) -> Column:
    """Whether ``line`` runs on ``daytype``; restricted lines need a listed day type.

    A null day type is not a listed one, so restricted lines do not run then.
    """
    cond = F.lit(True)
    for name, daytypes in service.items():
        allowed = F.coalesce(daytype.isin(list(daytypes)), F.lit(False))
        cond = F.when(line == F.lit(name), allowed).otherwise(cond)
    return cond


def running_lines(lines: Column, daytype: Column,
                  service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE) -> Column:
    """The subset of a station's lines that run on ``daytype``."""
    return F.filter(lines, lambda line: runs_on(line, daytype, service))


def service_daytypes(service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE) -> list[str]:
    """The day types the service rules name; every other day type behaves alike."""
    return sorted({d for days in service.values() for d in days})


def _class_column(daytype: str | None) -> str:
    return f"lines_on_{daytype}" if daytype is not None else "lines_on_other"


def service_bridge(clean: DataFrame, lines: Sequence[str] = LINES,
                   service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE,
                   express_masks: Mapping[str, str] = EXPRESS_MASKS) -> DataFrame:
    """The station bridge plus, per day-type class, the array of lines running then.

    The array functions run here, once per station, so the ride facts only
    pick a precomputed array with a plain CASE (see ``lines_running_on``).
    """
    return add_running_lines(station_bridge(clean, lines, express_masks), service)


def add_running_lines(bridge: DataFrame, service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE) -> DataFrame:
    """``bridge`` with, per day-type class, those of its ``lines`` that run then."""
    classes = [*service_daytypes(service), None]
    return bridge.select(
        "*", *[running_lines(F.col("lines"), F.lit(d).cast("string"), service)
               .alias(_class_column(d)) for d in classes])


def join_bridge(facts: DataFrame, bridge: DataFrame, clean: DataFrame, how: str = "inner",
                max_stops: int = BROADCAST_MAX_STOPS, spread: int = 64) -> DataFrame:
    """Join ride facts with parsed dates to the station bridge.

    The bridge has at most one row per stop, so the stop list's row count bounds it. Up to
    ``max_stops`` it is broadcast. Beyond, both sides are shuffled on the station and one of
    ``spread`` parts of the days, which splits a busy station's rows over that many tasks;
    the bridge, far smaller than the facts, is repeated for each part.
    """
    if clean.count() <= max_stops:
        return facts.join(F.broadcast(bridge), F.col("station_id") == F.col("map_id"), how)
    facts = facts.withColumn("day_part", F.pmod(F.hash("date"), F.lit(spread)))
    parts = bridge.withColumn("bridge_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return facts.join(parts.hint("shuffle_hash"), (F.col("station_id") == F.col("map_id"))
                      & (F.col("day_part") == F.col("bridge_part")), how).drop("day_part", "bridge_part")


def lines_running_on(daytype: Column,
                     service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE) -> Column:
    """Pick the ``service_bridge`` array of lines running on ``daytype``."""
    choice = F.col(_class_column(None))
    for d in reversed(service_daytypes(service)):
        choice = F.when(daytype == F.lit(d), F.col(_class_column(d))).otherwise(choice)
    return choice


def station_line_counts(clean: DataFrame, lines: Sequence[str] = LINES,
                        service: Mapping[str, Sequence[str]] = RESTRICTED_SERVICE,
                        express_masks: Mapping[str, str] = EXPRESS_MASKS,
                        weekday: str = "W") -> DataFrame:
    """Lines running at each station on weekdays and on other days.

    Only stations with at least one line are listed. ``offday_lines`` leaves out
    the lines whose service runs on weekdays only.
    """
    weekday_only = [name for name, days in service.items() if set(days) == {weekday}]
    bridge = station_bridge(clean, lines, express_masks).where(F.size("lines") > 0)
    offday = F.filter("lines", lambda line: ~line.isin(weekday_only)) if weekday_only else F.col("lines")
    return bridge.select(
        "map_id",
        F.size("lines").cast("bigint").alias("weekday_lines"),
        F.size(offday).cast("bigint").alias("offday_lines"),
    )


# Reference SQL (DuckDB, over a view named ``stops``) stating what the
# operators above return. Tests compare the operators with it.

CLEAN_STOPS_SQL = """
SELECT stop_id, direction_id, stop_name,
       replace(station_name, 'Ran Ryan', 'Dan Ryan') AS station_name,
       replace(replace(station_descriptive_name, '  ', ' '), 'Ran Ryan', 'Dan Ryan')
           AS station_descriptive_name,
       map_id, ada,
       coalesce(red, false) AS red, coalesce(blue, false) AS blue,
       coalesce(g, false) AS green, coalesce(brn, false) AS brown,
       coalesce(p, false) AS purple, coalesce(pexp, false) AS purple_express,
       coalesce(y, false) AS yellow, coalesce(pnk, false) AS pink,
       coalesce(o, false) AS orange, location
FROM stops
"""

STATION_FLAGS_SQL = f"""
WITH clean_stops AS ({CLEAN_STOPS_SQL})
SELECT map_id,
       bool_or(red) AS red, bool_or(blue) AS blue, bool_or(green) AS green,
       bool_or(brown) AS brown, bool_or(purple) AS purple,
       bool_or(purple_express AND NOT purple) AS purple_express,
       bool_or(yellow) AS yellow, bool_or(pink) AS pink, bool_or(orange) AS orange
FROM clean_stops
GROUP BY map_id
"""

STATION_NAMES_SQL = f"""
WITH clean_stops AS ({CLEAN_STOPS_SQL})
SELECT map_id,
       first(station_name ORDER BY station_name NULLS LAST,
             station_descriptive_name NULLS LAST) AS station_name,
       first(station_descriptive_name ORDER BY station_name NULLS LAST,
             station_descriptive_name NULLS LAST) AS station_descriptive_name
FROM clean_stops
GROUP BY map_id
"""

STATION_LINES_SQL = f"""
WITH flags AS ({STATION_FLAGS_SQL}),
names AS ({STATION_NAMES_SQL}),
long AS (
    SELECT map_id, line FROM (
        UNPIVOT flags ON red, blue, green, brown, purple, purple_express, yellow, pink, orange
        INTO NAME line VALUE served)
    WHERE served
)
SELECT n.station_name, n.station_descriptive_name, l.map_id, l.line,
       count(*) OVER (PARTITION BY l.map_id) AS n_lines
FROM long l JOIN names n USING (map_id)
"""

STATION_LINE_COUNTS_SQL = f"""
WITH sl AS ({STATION_LINES_SQL})
SELECT map_id, count(*) AS weekday_lines,
       count(*) FILTER (WHERE line <> 'purple_express') AS offday_lines
FROM sl
GROUP BY map_id
"""
