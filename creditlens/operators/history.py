"""Rating-history jobs: latest rating, history statistics, actions and transitions.

Actions of one company are ordered by date, then ``action_id``.  Per-company
results use aggregates with a map-side partial step (``max_by``, counts), so a
company with very many actions does not pin one task; only the consecutive
action pairs (previous rating) need an ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scale import on_scale, scale_index

HISTORY_COLUMNS = ["rating_updates", "unique_ratings", "first_rating_date", "last_rating_date",
                   "rating_history_days", "rating_change_frequency"]

UPGRADE_RATIONALE = "Rating upgrade reflects changes in financial metrics and market conditions"
DOWNGRADE_RATIONALE = "Rating downgrade reflects changes in financial metrics and market conditions"


def latest_rating(ratings: DataFrame, only_on_scale: bool = False) -> DataFrame:
    """Each company's latest non-NULL rating: greatest date, then greatest ``action_id``.

    Returns ``company_id, rating, date, action_id``.  With ``only_on_scale``
    off-scale ratings are ignored as well.
    """
    keep = F.col("rating").isNotNull()
    if only_on_scale:
        keep = keep & on_scale(F.col("rating"))
    newest = F.max_by(F.struct("rating", "date", "action_id"), F.struct("date", "action_id"))
    return (ratings.filter(keep).groupBy("company_id").agg(newest.alias("_r"))
            .select("company_id", "_r.rating", "_r.date", "_r.action_id"))


def _history_aggs() -> list:
    return [
        F.count("rating").alias("rating_updates"),
        F.count_distinct("rating").alias("unique_ratings"),
        F.min("date").alias("first_rating_date"),
        F.max("date").alias("last_rating_date"),
    ]


def _with_span(df: DataFrame) -> DataFrame:
    days = F.datediff("last_rating_date", "first_rating_date")
    return df.withColumns({
        "rating_history_days": days,
        "rating_change_frequency": F.when(days != 0, F.col("rating_updates") / days),
    })


def rating_history(ratings: DataFrame) -> DataFrame:
    """Per company: non-NULL rating count, distinct ratings, first and last date,
    span in days and records per day (NULL for a zero-day span)."""
    return _with_span(ratings.groupBy("company_id").agg(*_history_aggs())) \
        .select("company_id", *HISTORY_COLUMNS)


def attach_rating_history(metrics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each distinct metrics row with its company's rating history statistics."""
    rows = metrics.select("company_id", "date").dropDuplicates(["company_id", "date"])
    return rows.join(rating_history(ratings), "company_id", "left") \
        .select("company_id", "date", *HISTORY_COLUMNS)


def history_before(points: DataFrame, ratings: DataFrame, point_date: str = "date") -> DataFrame:
    """Rating history of each (company_id, ``point_date``) row over actions dated strictly before it.

    Returns the point columns plus the history columns and ``prior_rating``
    (latest non-NULL rating before the point).  A point without earlier
    actions gets 0 counts and NULL elsewhere.

    Points and actions become one series with a row per company and day, and
    running totals over it give every point its history without a join.  A
    partial aggregate builds the series, so a company has at most as many rows
    in the window as there are calendar days, whatever its number of actions.
    """
    known = ratings.filter(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    rated = F.col("rating").isNotNull()
    # The day on which a company got a rating for the first time counts towards its distinct ratings.
    firsts = known.filter(rated).groupBy("company_id", "rating").agg(F.min("date").alias("_day"))
    events = (points.select("company_id", F.col(point_date).alias("_day"), F.lit(True).alias("_point"))
              .unionByName(known.select("company_id", F.col("date").alias("_day"), F.col("date").alias("_action"),
                                        F.when(rated, F.struct("action_id", "rating")).alias("_rated")),
                           allowMissingColumns=True)
              .unionByName(firsts.select("company_id", "_day", F.lit(1).alias("_new")), allowMissingColumns=True))
    days = events.groupBy("company_id", "_day").agg(
        F.max("_point").alias("_point"), F.max("_action").alias("_action"), F.count("_rated").alias("_n"),
        F.max_by("_rated.rating", "_rated.action_id").alias("_rating"), F.count("_new").alias("_new"))
    before = Window.partitionBy("company_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    series = days.select(
        "company_id", F.col("_day").alias(point_date), "_point",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("rating_updates"),
        F.coalesce(F.sum("_new").over(before), F.lit(0)).alias("unique_ratings"),
        F.min("_action").over(before).alias("first_rating_date"),
        F.max("_action").over(before).alias("last_rating_date"),
        F.last("_rating", ignorenulls=True).over(before).alias("prior_rating"))
    return _with_span(series.filter("_point")).select("company_id", point_date, *HISTORY_COLUMNS, "prior_rating")


def point_in_time_history(metrics: DataFrame, ratings: DataFrame) -> DataFrame:
    """History features per distinct metrics row from actions dated before it."""
    rows = metrics.select("company_id", "date").dropDuplicates(["company_id", "date"])
    return history_before(rows, ratings, "date")


def with_previous_action(ratings: DataFrame, value: str = "rating") -> DataFrame:
    """Add ``previous_<value>`` (the company's preceding action by date, then
    ``action_id``) and ``is_first`` (its earliest action).

    The ordered window runs per company *and day*, so even a company holding a
    large share of all actions is spread over many tasks.  The first action of
    a day takes the last value of the company's previous action day, found in
    a per-company series of daily tails (one row per action day).
    """
    w_day = Window.partitionBy("company_id", "date").orderBy("action_id")
    rows = ratings.withColumns({
        "_prev_in_day": F.lag(value).over(w_day),
        "_day_pos": F.row_number().over(w_day),
    })
    tails = ratings.groupBy("company_id", "date").agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.col("action_id")).alias("_tail"))
    w_days = Window.partitionBy("company_id").orderBy("date")
    tails = tails.select("company_id", "date",
                         F.lag("_tail.v").over(w_days).alias("_prev_day_tail"),
                         (F.row_number().over(w_days) == 1).alias("_first_day"))
    rows = rows.join(tails, ["company_id", "date"], "inner")
    first_of_day = F.col("_day_pos") == 1
    return rows.withColumns({
        f"previous_{value}": F.when(first_of_day, F.col("_prev_day_tail"))
        .otherwise(F.col("_prev_in_day")),
        "is_first": first_of_day & F.col("_first_day"),
    }).drop("_prev_in_day", "_day_pos", "_prev_day_tail", "_first_day")


def rating_actions(ratings: DataFrame) -> DataFrame:
    """Label each action against the company's preceding one.

    ``rating_change`` is ``upgrade`` when the scale index falls, ``downgrade``
    when it rises, ``no change`` when equal or on the first action, and NULL
    when either rating is NULL or off the scale.  An upgrade or downgrade
    replaces the rationale; ``review_type`` marks the first action.
    """
    df = with_previous_action(ratings.drop("previous_rating"), "rating")
    cur, prev = scale_index(F.col("rating")), scale_index(F.col("previous_rating"))
    change = (F.when(F.col("is_first"), F.lit("no change"))
              .when(cur.isNull() | prev.isNull(), F.lit(None).cast("string"))
              .when(cur < prev, F.lit("upgrade"))
              .when(cur > prev, F.lit("downgrade"))
              .otherwise(F.lit("no change")))
    df = df.withColumn("rating_change", change)
    rationale = (F.when(F.col("rating_change") == "upgrade", F.lit(UPGRADE_RATIONALE))
                 .when(F.col("rating_change") == "downgrade", F.lit(DOWNGRADE_RATIONALE))
                 .otherwise(F.col("rationale")))
    review = F.when(F.col("is_first"), F.lit("Regular Review")).otherwise(F.lit("Rating Action"))
    return df.select("action_id", "company_id", "date", "rating", "previous_rating",
                     "rating_change", rationale.alias("rationale"), review.alias("review_type"))


def rating_transitions(ratings: DataFrame) -> DataFrame:
    """Count consecutive on-scale rating pairs per company, with shares per ``from_rating``.

    A pair with a NULL or off-scale rating on either side is skipped, never
    bridged.
    """
    pairs = with_previous_action(
        ratings.select("company_id", "date", "action_id", "rating"), "rating") \
        .select(F.col("previous_rating").alias("from_rating"), F.col("rating").alias("to_rating"))
    pairs = pairs.filter(on_scale(F.col("from_rating")) & on_scale(F.col("to_rating")))
    counts = pairs.groupBy("from_rating", "to_rating").agg(F.count(F.lit(1)).alias("transitions"))
    # At most 22 rows per from_rating remain, so the share window is tiny.
    total = F.sum("transitions").over(Window.partitionBy("from_rating"))
    return counts.select("from_rating", "to_rating", "transitions",
                         (F.col("transitions") / total).alias("share"))
