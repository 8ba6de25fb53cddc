"""Calendar and cyclical date features as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column) -> dict[str, Column]:
    """``year``, ``month`` (1-12), ``quarter`` (1-4) and ``dayofweek`` (Monday 0 .. Sunday 6)."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "dayofweek": F.weekday(date),
    }


def cyclical_columns(date: Column) -> dict[str, Column]:
    """Sine and cosine of ``2*pi*month/12`` and ``2*pi*dayofweek/7``."""
    month = F.month(date).cast("double")
    dow = F.weekday(date).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "month_sin": F.sin(F.lit(two_pi) * month / F.lit(12.0)),
        "month_cos": F.cos(F.lit(two_pi) * month / F.lit(12.0)),
        "day_sin": F.sin(F.lit(two_pi) * dow / F.lit(7.0)),
        "day_cos": F.cos(F.lit(two_pi) * dow / F.lit(7.0)),
    }
