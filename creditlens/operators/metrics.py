"""Quarterly metrics preparation: ratios, fills, z-scores and date features.

Whole-table statistics (means, deviations) are computed in one aggregation
pass with a map-side partial step; only the handful of resulting numbers
reach the driver, and they are applied as literals in a single projection
that stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions.dates import calendar_columns, cyclical_columns
from ..sources.tables import METRIC_VALUE_COLUMNS

# Columns carried forward from the company's previous quarter when missing.
FILL_FORWARD_COLUMNS = ["revenue", "debt_ratio", "current_ratio", "quick_ratio", "roa", "roe",
                        "operating_margin"]
RATIO_COLUMNS = ["debt_to_equity", "interest_coverage"]
PREPARED_COLUMNS = METRIC_VALUE_COLUMNS + RATIO_COLUMNS


def distinct_rows(metrics: DataFrame) -> DataFrame:
    """One row per (company_id, date); rows equal in those keys are copies."""
    return metrics.dropDuplicates(["company_id", "date"])


def derived_ratios(metrics: DataFrame) -> DataFrame:
    """Add ``debt_to_equity = d/(1-d)`` and ``interest_coverage = m/d`` from raw values."""
    d, m = F.col("debt_ratio"), F.col("operating_margin")
    return metrics.withColumns({"debt_to_equity": N.debt_to_equity(d),
                                "interest_coverage": N.interest_coverage(m, d)})


def coverage_ratios(metrics: DataFrame, floor: float = 0.01) -> DataFrame:
    """Add the floored ``interest_coverage_ratio = m / max(d, floor)`` and ``debt_to_equity``."""
    d, m = F.col("debt_ratio"), F.col("operating_margin")
    return metrics.withColumns({
        "interest_coverage_ratio": N.floored_interest_coverage(m, d, floor),
        "debt_to_equity": N.debt_to_equity(d),
    })


def clear_non_finite(metrics: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NaN and infinities in ``columns`` (default: the ten value columns) become NULL."""
    cols = columns or METRIC_VALUE_COLUMNS
    return metrics.withColumns({c: N.clear_non_finite(F.col(c)) for c in cols})


def forward_fill(metrics: DataFrame, columns: list[str] | None = None,
                 missing_nan: bool = True) -> DataFrame:
    """Carry each company's last known value forward in date order.

    A NULL (and, with ``missing_nan``, a NaN) takes the value of the latest
    earlier row of the same company that has one; infinities count as values.
    Each company's rows are a bounded series of quarters, so the window per
    company stays small.
    """
    cols = columns or FILL_FORWARD_COLUMNS
    w = Window.partitionBy("company_id").orderBy("date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def known(c: str):
        col = F.col(c)
        return F.when(~F.isnan(col), col) if missing_nan else col

    return metrics.withColumns({c: F.last(known(c), ignorenulls=True).over(w) for c in cols})


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, dict[str, float | None]]:
    """Mean, population variance and counts of each column, in one pass.

    Returns ``{column: {"mean", "var", "n", "rows"}}``; ``n`` counts non-NULL
    values and ``rows`` all rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_pop(c).alias(f"v{i}"), F.count(c).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return {c: {"mean": row[f"m{i}"], "var": row[f"v{i}"], "n": row[f"n{i}"], "rows": row["_rows"]}
            for i, c in enumerate(columns)}


def mean_fill_exprs(stats: dict, columns: list[str]) -> dict:
    """Expressions replacing NULL by the column mean; all-NULL columns stay NULL."""
    out = {}
    for c in columns:
        mean = stats[c]["mean"]
        out[c] = F.col(c) if mean is None else F.coalesce(F.col(c), F.lit(float(mean)))
    return out


def zscore_exprs(stats: dict, columns: list[str]) -> dict:
    """Expressions ``(x - mean) / population deviation`` of the mean-filled column.

    Filling with the mean keeps the mean and scales the sum of squares by
    ``n / rows``, so the deviation of the filled column comes from the same
    pass; a zero deviation gives 0.
    """
    out = {}
    for c in columns:
        s = stats[c]
        if s["mean"] is None:
            out[c] = F.lit(None).cast("double")
            continue
        var_filled = (s["var"] or 0.0) * s["n"] / s["rows"]
        std = math.sqrt(var_filled)
        filled = F.coalesce(F.col(c), F.lit(float(s["mean"])))
        out[c] = F.lit(0.0) if std == 0.0 else (filled - F.lit(float(s["mean"]))) / F.lit(std)
    return out


def impute_mean(metrics: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clear non-finite values, then fill NULLs with the whole-table column mean."""
    cols = columns or METRIC_VALUE_COLUMNS
    cleared = clear_non_finite(metrics, cols)
    return cleared.withColumns(mean_fill_exprs(column_stats(cleared, cols), cols))


def standardize(metrics: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Z-score each column of the mean-filled table over all rows."""
    cols = columns or METRIC_VALUE_COLUMNS
    cleared = clear_non_finite(metrics, cols)
    return cleared.withColumns(zscore_exprs(column_stats(cleared, cols), cols))


def fill_series(metrics: DataFrame) -> DataFrame:
    """Steps 1-3 of preparation on distinct rows: raw ratios, clear non-finite, forward fill."""
    rows = derived_ratios(distinct_rows(metrics))
    rows = clear_non_finite(rows, PREPARED_COLUMNS)
    return forward_fill(rows, FILL_FORWARD_COLUMNS, missing_nan=False)


def prepare_metrics(metrics: DataFrame) -> DataFrame:
    """Full numeric preparation of distinct (company_id, date) rows.

    (1) ratios from raw values, (2) NaN and infinities to NULL, (3) per-company
    forward fill, (4) mean fill, (5) z-scores with population deviation.
    Steps 4 and 5 share one statistics pass over the filled series.
    """
    series = fill_series(metrics).select("company_id", "date", *PREPARED_COLUMNS)
    stats = column_stats(series, PREPARED_COLUMNS)
    return series.withColumns(zscore_exprs(stats, PREPARED_COLUMNS))


def days_since_update(metrics: DataFrame) -> DataFrame:
    """Days since the company's previous distinct metrics date; NULL on its first."""
    rows = metrics.select("company_id", "date").dropDuplicates(["company_id", "date"])
    w = Window.partitionBy("company_id").orderBy("date")
    return rows.withColumn("days_since_update", F.datediff("date", F.lag("date").over(w)))


def calendar_features(metrics: DataFrame) -> DataFrame:
    """Year, month, quarter and weekday (Monday 0) of each distinct metrics date."""
    rows = metrics.select("company_id", "date").dropDuplicates(["company_id", "date"])
    return rows.withColumns(calendar_columns(F.col("date")))


def cyclical_features(metrics: DataFrame) -> DataFrame:
    """Sine and cosine of month and weekday of each distinct metrics date."""
    rows = metrics.select("company_id", "date").dropDuplicates(["company_id", "date"])
    return rows.withColumns(cyclical_columns(F.col("date")))


def temporal_features(metrics: DataFrame) -> DataFrame:
    """Calendar parts, cyclical encodings and days since the previous row, together."""
    rows = days_since_update(metrics)
    rows = rows.withColumns(calendar_columns(F.col("date")))
    rows = rows.withColumns(cyclical_columns(F.col("date")))
    return rows.select("company_id", "date", "year", "month", "quarter", "dayofweek",
                       "month_sin", "month_cos", "day_sin", "day_cos", "days_since_update")
