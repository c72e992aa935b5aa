"""Text repairs for station names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_double_spaces(text: Column) -> Column:
    """Replace each pair of spaces with one, in one left-to-right pass.

    Three spaces therefore become two, as a plain substring replace does.
    """
    return F.replace(text, F.lit("  "), F.lit(" "))


def apply_corrections(text: Column, corrections: Iterable[tuple[str, str]]) -> Column:
    """Apply ordered (wrong, right) substring corrections."""
    for wrong, right in corrections:
        text = F.replace(text, F.lit(wrong), F.lit(right))
    return text
