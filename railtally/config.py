"""Defaults shared by the operators.

Everything here is a default argument, never a hidden constant: each operator
that uses a value also accepts it as a parameter.
"""

from __future__ import annotations

import datetime as dt

# The nine line names, in the order of the stop list's flag columns.
LINES: tuple[str, ...] = (
    "red", "blue", "green", "brown", "purple", "purple_express", "yellow", "pink", "orange",
)

# Stop-list flag column -> line name (red, blue, g, brn, p, pexp, y, pnk, o).
FLAG_TO_LINE: dict[str, str] = {
    "red": "red",
    "blue": "blue",
    "g": "green",
    "brn": "brown",
    "p": "purple",
    "pexp": "purple_express",
    "y": "yellow",
    "pnk": "pink",
    "o": "orange",
}

# Ordered text corrections applied to both station name columns.
NAME_CORRECTIONS: tuple[tuple[str, str], ...] = (("Ran Ryan", "Dan Ryan"),)

# An express line counts at a stop only when the stop is not also on its base
# line: local purple stops are flagged for both purple lines.
EXPRESS_MASKS: dict[str, str] = {"purple_express": "purple"}

# Day types of the ridership table: weekday, Saturday, and Sunday or holiday. Others may occur.
DAYTYPES: tuple[str, ...] = ("A", "U", "W")

# Lines that run only on some day types; every other line runs every day.
# The purple express runs on weekdays ("W") only.
RESTRICTED_SERVICE: dict[str, tuple[str, ...]] = {"purple_express": ("W",)}

# Day from which line-days are labelled validation instead of train.
SPLIT_DATE = dt.date(2019, 1, 1)
# Processed line-days keep dates strictly before this day.
CUTOFF_DATE = dt.date(2020, 1, 1)
# The fit job trains on this many months before the split (None: all history).
LOOKBACK_MONTHS: int | None = 12

# Feed resource ids of the ridership table and the stop list.
RIDERSHIP_RESOURCE = "q7rd-2xkd"
STOPS_RESOURCE = "m4st-9pwe"

# Columns the allocation needs in the ridership table.
REQUIRED_RIDERSHIP_COLUMNS: tuple[str, ...] = ("station_id", "date", "daytype")

# The stop list's seventeen columns, in feed order.
STOP_COLUMNS: tuple[str, ...] = (
    "stop_id", "direction_id", "stop_name", "station_name", "station_descriptive_name",
    "map_id", "ada", "red", "blue", "g", "brn", "p", "pexp", "y", "pnk", "o", "location",
)

# The ridership table's five columns, in feed order.
RIDERSHIP_COLUMNS: tuple[str, ...] = ("station_id", "stationname", "date", "daytype", "rides")

# The station bridge is broadcast to the ride facts only when the stop list,
# which bounds the bridge's rows, has at most this many rows (about 200 bytes a
# bridge row, so at most about 40 MB). Larger bridges use a shuffle join.
BROADCAST_MAX_STOPS = 200_000
