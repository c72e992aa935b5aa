"""Date text parsing.

The ridership feed writes days as month/day/year (zero padding optional) or as
year-month-day, sometimes followed by a zero time. Layouts are matched by
pattern first, so a value must fit a layout exactly and be a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Year-month-day, optionally followed by a zero time of day.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00\.000)?\z"


def try_parse_date(text: Column) -> Column:
    """Parse date text in any known layout; null when it fits none.

    The patterns fix the layout, so a plain cast of year-month-day text is left to do. It
    takes half the time of a parse by format, which counts in tables of many rows.
    """
    month, day = F.substring_index(text, "/", 1), F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return (
        F.when(text.rlike(MDY_PATTERN), F.concat_ws("-", F.substring_index(text, "/", -1), month, day).try_cast("date"))
        .when(text.rlike(ISO_PATTERN), F.substring(text, 1, 10).try_cast("date"))
    )


def parse_date(text: Column) -> Column:
    """Parse date text, failing the job on non-null text that fits no layout."""
    failure = F.when(text.isNotNull(),
                     F.raise_error(F.concat(F.lit("unparseable ridership date: "), text)))
    return F.coalesce(try_parse_date(text), failure.cast("date"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
