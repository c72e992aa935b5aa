"""The paged open-data feed: pages of raw text rows, one fetch at a time.

Each fetch of a resource stores pages of rows whose first row (page 0, row 0)
is the header. Pages may be re-sent, repeating their rows exactly, and the
header reappears at the top of every page. These operators turn the raw rows
into data rows, named text columns, and typed, validated ridership rows.

Scale notes: the only per-fetch state is the header, one small row per fetch
found by a partial ``min_by`` aggregate; it joins the rows as a broadcast only
when Spark measures it under the threshold. De-duplicating re-sent rows is a
hash aggregate on (fetch, page, row), never a window over a whole fetch, so a
fetch holding a large share of rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import RIDERSHIP_COLUMNS, RIDERSHIP_RESOURCE, STOP_COLUMNS, STOPS_RESOURCE
from railtally.functions.dates import try_parse_date

POSITION = ["fetch_id", "page_no", "row_no"]
DIGITS = r"^[0-9]+\z"
OPTIONAL_DIGITS = r"^[0-9]*\z"


def fetch_headers(pages: DataFrame) -> DataFrame:
    """One row per fetch: the fields of its first row by (page_no, row_no), and the same lower-cased as ``names``."""
    headers = pages.groupBy("fetch_id").agg(
        F.min_by("fields", F.struct("page_no", "row_no")).alias("header"))
    return headers.withColumn("names", F.transform("header", F.lower))


def stored_positions(pages: DataFrame) -> DataFrame:
    """One row per (fetch, page, row) with the number of stored copies."""
    return pages.groupBy(*POSITION).agg(
        F.first("fetched_at").alias("fetched_at"),
        F.first("resource").alias("resource"),
        F.first("fields").alias("fields"),
        F.count(F.lit(1)).alias("copies"),
    )


def positions_with_header(pages: DataFrame) -> DataFrame:
    """Distinct stored positions with their fetch's header and a header-row flag."""
    positions = stored_positions(pages)
    return (positions.join(fetch_headers(pages), "fetch_id")
            .withColumn("is_header", F.col("fields").eqNullSafe(F.col("header"))))


def data_rows(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE) -> DataFrame:
    """Data rows of ``resource`` with the column names of their fetch (repeated headers dropped)."""
    of_resource = pages.where(F.col("resource") == resource)
    return (positions_with_header(of_resource).where(~F.col("is_header"))
            .select(*POSITION, "fetched_at", "fields", "names"))


def paged_scan(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE) -> DataFrame:
    """Every data row of every fetch of ``resource``, fields exactly as stored."""
    return data_rows(pages, resource).select(*POSITION, "fetched_at", "fields")


def newest_fetch(pages: DataFrame, resource: str) -> DataFrame:
    """The resource's fetch with the latest fetched_at, ties to the larger fetch_id."""
    latest = (pages.where(F.col("resource") == resource)
              .groupBy().agg(F.max(F.struct("fetched_at", "fetch_id")).alias("k")))
    return latest.select(F.col("k.fetch_id").alias("fetch_id")).where(F.col("fetch_id").isNotNull())


def paged_scan_limit(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE,
                     n: int | str | float = 10) -> DataFrame:
    """At most ``n`` data rows of the resource's newest fetch, as a quick look."""
    n = int(n)
    newest = pages.join(newest_fetch(pages, resource), "fetch_id", "left_semi")
    return paged_scan(newest, resource).limit(max(n, 0))


def field_by_name(names: Column, fields: Column, name: str) -> Column:
    """The field under ``name`` in the fetch's lower-cased column names, null if absent."""
    pos = F.array_position(names, F.lit(name))
    return F.when((pos > 0) & (pos <= F.size(fields)), F.try_element_at(fields, pos.cast("int")))


def tabulate(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lay data rows out as text columns named by their fetch's header, lower-cased.

    Inlined from a struct, each field is looked up once for a row. Plain columns would be looked up
    again wherever a later check or cast mentions them, which is dozens of times.
    """
    named = F.struct(*[field_by_name(F.col("names"), F.col("fields"), c).alias(c) for c in columns])
    return rows.select(*POSITION, "fetched_at", "fields", F.inline(F.array(named)))


def tabulate_ridership(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE) -> DataFrame:
    """The ridership feed's data rows as five named text columns."""
    return tabulate(data_rows(pages, resource), RIDERSHIP_COLUMNS)


def tabulate_stops(pages: DataFrame, resource: str = STOPS_RESOURCE) -> DataFrame:
    """The stop-list feed's data rows as seventeen named text columns."""
    return tabulate(data_rows(pages, resource), STOP_COLUMNS)


def ridership_limit(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE, n: int | str | float = 100) -> DataFrame:
    """At most ``n`` rows of the newest ridership fetch as named text columns."""
    return _newest_rows(pages, resource, RIDERSHIP_COLUMNS, n)


def stops_limit(pages: DataFrame, resource: str = STOPS_RESOURCE, n: int | str | float = 100) -> DataFrame:
    """At most ``n`` rows of the newest stop-list fetch as named text columns."""
    return _newest_rows(pages, resource, STOP_COLUMNS, n)


def _newest_rows(pages: DataFrame, resource: str, columns: Sequence[str], n: int | str | float) -> DataFrame:
    newest = pages.join(newest_fetch(pages, resource), "fetch_id", "left_semi")
    return tabulate(data_rows(newest, resource), columns).select(*columns).limit(max(int(n), 0))


def ridership_failure(n_columns: int = len(RIDERSHIP_COLUMNS)) -> Column:
    """The first validation check a tabulated ridership row fails, or null.

    Checks in order: field_count (exactly five fields), station_id (ASCII
    digits), date (a real day in a known layout) and rides (empty or digits).
    Nothing is trimmed, so spaces, signs and commas fail.
    """
    return (
        F.when(F.size("fields") != n_columns, "field_count")
        .when(~F.coalesce(F.col("station_id").rlike(DIGITS), F.lit(False)), "station_id")
        .when(try_parse_date(F.col("date")).isNull(), "date")
        .when(~F.coalesce(F.col("rides").rlike(OPTIONAL_DIGITS), F.lit(False)), "rides")
    )


def checked_ridership(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE) -> DataFrame:
    """Tabulated ridership rows with ``reason``, null for rows passing every check."""
    return tabulate_ridership(pages, resource).withColumn("reason", ridership_failure())


def typed_ridership(checked: DataFrame) -> DataFrame:
    """Valid checked rows cast to the ridership types, with their fetch."""
    return checked.where(F.col("reason").isNull()).select(
        *POSITION, "fetched_at",
        F.col("station_id").try_cast("bigint").alias("station_id"),
        F.col("stationname"),
        try_parse_date(F.col("date")).alias("date"),
        F.when(F.col("daytype") != "", F.col("daytype")).alias("daytype"),
        F.when(F.col("rides") != "", F.col("rides").try_cast("bigint")).alias("rides"),
    )


def fetch_ridership(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE) -> DataFrame:
    """Valid ridership feed rows, typed, with their fetch and position."""
    return typed_ridership(checked_ridership(pages, resource))


def feed_quarantine(pages: DataFrame, resource: str = RIDERSHIP_RESOURCE) -> DataFrame:
    """Ridership feed rows failing validation, with the first failed check."""
    return (checked_ridership(pages, resource).where(F.col("reason").isNotNull())
            .select(*POSITION, "reason", "fields"))


BOOLEAN_STOP_COLUMNS = ("ada", "red", "blue", "g", "brn", "p", "pexp", "y", "pnk", "o")
ID_STOP_COLUMNS = ("stop_id", "map_id")


def _stop_failure() -> Column:
    reason = F.lit(None).cast("string")
    for name in reversed(BOOLEAN_STOP_COLUMNS):
        ok = F.coalesce(F.col(name).isin("true", "false", ""), F.lit(False))
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    for name in reversed(ID_STOP_COLUMNS):
        ok = F.coalesce(F.col(name).rlike(DIGITS), F.lit(False))
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def checked_stops(pages: DataFrame, resource: str = STOPS_RESOURCE,
                  newest_only: bool = True) -> DataFrame:
    """Tabulated stop-list rows (newest fetch by default) with a failure ``reason``."""
    if newest_only:
        pages = pages.join(newest_fetch(pages, resource), "fetch_id", "left_semi")
    return tabulate_stops(pages, resource).withColumn("reason", _stop_failure())


def typed_stops(checked: DataFrame) -> DataFrame:
    """Valid stop rows cast to the stop schema; empty text becomes null."""
    def cast(name: str) -> Column:
        c = F.col(name)
        if name in ID_STOP_COLUMNS:
            return c.try_cast("bigint").alias(name)
        if name in BOOLEAN_STOP_COLUMNS:
            return F.when(c == "true", True).when(c == "false", False).alias(name)
        return F.when(c != "", c).alias(name)
    return checked.where(F.col("reason").isNull()).select(*[cast(c) for c in STOP_COLUMNS])


def stops_refresh(pages: DataFrame, resource: str = STOPS_RESOURCE) -> DataFrame:
    """The newest stop-list fetch cast to the stop schema, invalid rows left out."""
    return typed_stops(checked_stops(pages, resource))


def fetch_summary(pages: DataFrame, ridership_resource: str = RIDERSHIP_RESOURCE) -> DataFrame:
    """Per fetch: pages, stored, re-sent, header and data rows, valid and quarantined.

    Aggregates per (fetch, page) first and then per fetch, so counting pages
    needs no distinct-count expansion.
    """
    pos = positions_with_header(pages)
    is_ride = F.col("resource") == ridership_resource
    named = pos.select(
        *POSITION, "resource", "fetched_at", "copies", "is_header", "fields",
        *[field_by_name(F.col("names"), F.col("fields"), c).alias(c) for c in RIDERSHIP_COLUMNS])
    flagged = named.select(
        "fetch_id", "page_no", "resource", "fetched_at", "copies", "is_header",
        F.when(is_ride & ~F.col("is_header"), ridership_failure().isNull()).alias("valid"))
    per_page = flagged.groupBy("fetch_id", "page_no").agg(
        F.first("resource").alias("resource"),
        F.first("fetched_at").alias("fetched_at"),
        F.sum("copies").alias("n_stored"),
        F.count(F.lit(1)).alias("n_positions"),
        F.count(F.when(F.col("is_header"), 1)).alias("n_header"),
        F.count(F.when(~F.col("is_header"), 1)).alias("n_data"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_quarantined"),
    )
    per_fetch = per_page.groupBy("fetch_id").agg(
        F.first("resource").alias("resource"),
        F.first("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("n_stored").alias("n_stored"),
        F.sum("n_positions").alias("n_positions"),
        F.sum("n_header").alias("n_header"),
        F.sum("n_data").alias("n_data"),
        F.sum("n_valid").alias("n_valid"),
        F.sum("n_quarantined").alias("n_quarantined"),
    )
    ride = F.col("resource") == ridership_resource
    return per_fetch.select(
        "fetch_id", "resource", "fetched_at", "n_pages", "n_stored",
        (F.col("n_stored") - F.col("n_positions")).alias("n_resent"),
        "n_header", "n_data",
        F.when(ride, F.col("n_valid")).alias("n_valid"),
        F.when(ride, F.col("n_quarantined")).alias("n_quarantined"),
    )


# Reference SQL (DuckDB, over a view ``feed_pages``).

def _data_rows_sql(resource: str) -> str:
    return f"""
WITH p AS (SELECT * FROM feed_pages WHERE resource = '{resource}'),
h AS (SELECT fetch_id, first(fields ORDER BY page_no, row_no) AS header FROM p GROUP BY fetch_id),
pos AS (SELECT DISTINCT fetch_id, page_no, row_no, fetched_at, fields FROM p)
SELECT pos.fetch_id, pos.page_no, pos.row_no, pos.fetched_at, pos.fields, h.header
FROM pos JOIN h USING (fetch_id)
WHERE pos.fields IS DISTINCT FROM h.header
"""


def _named(columns) -> str:
    return ",\n       ".join(
        f"fields[list_position(list_transform(header, lambda x: lower(x)), '{c}')] AS {c}"
        for c in columns)


PAGED_SCAN_SQL = f"""
SELECT fetch_id, page_no, row_no, fetched_at, fields FROM ({_data_rows_sql(RIDERSHIP_RESOURCE)})
"""

TABULATE_RIDERSHIP_FEED_SQL = f"""
SELECT fetch_id, page_no, row_no,
       {_named(RIDERSHIP_COLUMNS)}
FROM ({_data_rows_sql(RIDERSHIP_RESOURCE)})
"""

TABULATE_STOPS_FEED_SQL = f"""
SELECT fetch_id, page_no, row_no,
       {_named(STOP_COLUMNS)}
FROM ({_data_rows_sql(STOPS_RESOURCE)})
"""

_CHECKED_RIDERSHIP_SQL = f"""
WITH t AS (
    SELECT fetch_id, page_no, row_no, fetched_at, fields,
           {_named(RIDERSHIP_COLUMNS)}
    FROM ({_data_rows_sql(RIDERSHIP_RESOURCE)})
),
d AS (
    SELECT *, CASE
        WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE)
        WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00\\.000)?')
            THEN CAST(try_strptime(left(date, 10), '%Y-%m-%d') AS DATE)
        END AS parsed
    FROM t
)
SELECT *, CASE
    WHEN len(fields) <> 5 THEN 'field_count'
    WHEN NOT coalesce(regexp_full_match(station_id, '[0-9]+'), false) THEN 'station_id'
    WHEN parsed IS NULL THEN 'date'
    WHEN NOT coalesce(regexp_full_match(rides, '[0-9]*'), false) THEN 'rides'
    END AS reason
FROM d
"""

FETCH_RIDERSHIP_SQL = f"""
SELECT fetch_id, page_no, row_no, fetched_at,
       CAST(station_id AS BIGINT) AS station_id, stationname, parsed AS date,
       nullif(daytype, '') AS daytype, CAST(nullif(rides, '') AS BIGINT) AS rides
FROM ({_CHECKED_RIDERSHIP_SQL})
WHERE reason IS NULL
"""

FEED_QUARANTINE_SQL = f"""
SELECT fetch_id, page_no, row_no, reason, fields
FROM ({_CHECKED_RIDERSHIP_SQL})
WHERE reason IS NOT NULL
"""

_STOP_CHECKS = "\n    ".join(
    [f"WHEN NOT coalesce(regexp_full_match({c}, '[0-9]+'), false) THEN '{c}'"
     for c in ID_STOP_COLUMNS]
    + [f"WHEN NOT coalesce({c} IN ('true', 'false', ''), false) THEN '{c}'"
       for c in BOOLEAN_STOP_COLUMNS])

_STOP_CASTS = ",\n       ".join(
    f"CAST({c} AS BIGINT) AS {c}" if c in ID_STOP_COLUMNS
    else f"CASE WHEN {c} = 'true' THEN true WHEN {c} = 'false' THEN false END AS {c}"
    if c in BOOLEAN_STOP_COLUMNS
    else f"nullif({c}, '') AS {c}"
    for c in STOP_COLUMNS)

STOPS_REFRESH_SQL = f"""
WITH newest AS (
    SELECT arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM feed_pages WHERE resource = '{STOPS_RESOURCE}'
),
t AS (
    SELECT {_named(STOP_COLUMNS)}
    FROM ({_data_rows_sql(STOPS_RESOURCE)})
    WHERE fetch_id = (SELECT fetch_id FROM newest)
),
c AS (SELECT *, CASE {_STOP_CHECKS} END AS reason FROM t)
SELECT {_STOP_CASTS}
FROM c WHERE reason IS NULL
"""

FETCH_SUMMARY_SQL = f"""
WITH h AS (
    SELECT fetch_id, first(fields ORDER BY page_no, row_no) AS header
    FROM feed_pages GROUP BY fetch_id
),
stored AS (
    SELECT fetch_id, any_value(resource) AS resource, any_value(fetched_at) AS fetched_at,
           count(DISTINCT page_no) AS n_pages, count(*) AS n_stored,
           count(*) - count(DISTINCT (page_no, row_no)) AS n_resent
    FROM feed_pages GROUP BY fetch_id
),
pos AS (
    SELECT DISTINCT p.fetch_id, p.page_no, p.row_no, p.fields, h.header
    FROM feed_pages p JOIN h USING (fetch_id)
),
kinds AS (
    SELECT fetch_id,
           count(*) FILTER (WHERE fields IS NOT DISTINCT FROM header) AS n_header,
           count(*) FILTER (WHERE fields IS DISTINCT FROM header) AS n_data
    FROM pos GROUP BY fetch_id
),
checks AS (
    SELECT fetch_id, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
           count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined
    FROM ({_CHECKED_RIDERSHIP_SQL}) GROUP BY fetch_id
)
SELECT s.fetch_id, s.resource, s.fetched_at, s.n_pages, s.n_stored, s.n_resent,
       k.n_header, k.n_data,
       CASE WHEN s.resource = '{RIDERSHIP_RESOURCE}' THEN coalesce(c.n_valid, 0) END AS n_valid,
       CASE WHEN s.resource = '{RIDERSHIP_RESOURCE}' THEN coalesce(c.n_quarantined, 0) END
           AS n_quarantined
FROM stored s JOIN kinds k USING (fetch_id) LEFT JOIN checks c USING (fetch_id)
"""
