"""Schema checks that run before any Spark job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns an operator needs."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def column_presence(df: DataFrame, required: Iterable[str]) -> list[tuple[str, bool]]:
    """(name, present) for each required name, matching names ignoring case."""
    have = {c.lower() for c in df.columns}
    return [(name, name.lower() in have) for name in required]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail, naming every missing column, unless ``df`` has all of ``required``."""
    missing = [name for name, present in column_presence(df, required) if not present]
    if missing:
        raise MissingColumnsError(missing)
