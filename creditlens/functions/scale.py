"""The 22-step rating scale as column expressions.

Index 0 is the best rating and 21 the worst.  Text must match a scale entry
exactly (case and spaces count); anything else is "off the scale".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale, best (index 0) to worst (index 21).
RATING_SCALE = ["AAA", "AA+", "AA", "AA-", "A+", "A", "A-", "BBB+", "BBB", "BBB-", "BB+",
                "BB", "BB-", "B+", "B", "B-", "CCC+", "CCC", "CCC-", "CC", "C", "D"]

# Ratings a generated rating reply may carry: the first 16 steps, AAA to B-.
GENERATABLE_RATINGS = RATING_SCALE[:16]

# Rating outlooks.
OUTLOOKS = ["stable", "positive", "negative", "watch"]

MAX_INDEX = len(RATING_SCALE) - 1


def _scale_array() -> Column:
    return F.array(*[F.lit(r) for r in RATING_SCALE])


def scale_index(rating: Column) -> Column:
    """0-based scale index of ``rating``; NULL when NULL or off the scale."""
    pos = F.array_position(_scale_array(), rating)
    return F.when(pos > 0, (pos - 1).cast("int"))


def on_scale(rating: Column) -> Column:
    """True when ``rating`` is exactly a scale entry (never NULL)."""
    return F.coalesce(F.array_position(_scale_array(), rating) > 0, F.lit(False))


def rating_at(index: Column) -> Column:
    """Scale entry at a 0-based integer index."""
    return F.element_at(_scale_array(), (index + 1).cast("int"))


def shift_notches(rating: Column, adjustment: Column) -> Column:
    """Move ``rating`` by ``adjustment`` notches: ``scale[clamp(trunc(i + a), 0, 21)]``.

    Truncation is toward zero.  Clamping to [0, 21] before flooring gives the
    same result as truncating first and never overflows an integer.  Ratings
    off the scale, NULL ratings and a NaN or NULL adjustment pass unchanged.
    """
    idx = scale_index(rating)
    moved = idx.cast("double") + adjustment
    clamped = F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(MAX_INDEX)))
    shifted = rating_at(F.floor(clamped))
    return F.when(idx.isNull() | adjustment.isNull() | F.isnan(adjustment), rating) \
        .otherwise(shifted)


def clip_sentiment(avg_sentiment: Column, bound: float = 2.0) -> Column:
    """``sign(s) * min(|s|, bound)``; 0 when ``s`` is NULL, NaN stays NaN."""
    s = avg_sentiment
    return (F.when(s.isNull(), F.lit(0.0))
            .when(F.isnan(s), F.lit(float("nan")))
            .otherwise(F.signum(s) * F.least(F.abs(s), F.lit(float(bound)))))
