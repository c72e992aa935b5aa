"""Fourier terms of the calendar, the fixed seasonal regressors of the series model.

Time ``t`` counts days since 1970-01-01, so a season's phase is tied to the
calendar and not to a series' first row. Periods are in days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, period in days, number of harmonics): one week with 3, one year with 8.
SEASONS: tuple[tuple[str, float, int], ...] = (("week", 7.0, 3), ("year", 365.25, 8))


def fourier_terms(date: Column, seasons=SEASONS) -> list[Column]:
    """``{name}_sin_k`` and ``{name}_cos_k`` columns for each season and harmonic."""
    t = F.unix_date(date).cast("double")
    cols = []
    for name, period, harmonics in seasons:
        for k in range(1, harmonics + 1):
            angle = t * F.lit(2.0 * math.pi * k / period)
            cols.append(F.sin(angle).alias(f"{name}_sin_{k}"))
            cols.append(F.cos(angle).alias(f"{name}_cos_{k}"))
    return cols
