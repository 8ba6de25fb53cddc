"""Analyst tables that put ratings, predictions and news side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scale import scale_index
from ..functions.sentiment import label_value
from .combine import distinct_articles
from .history import latest_rating, rating_actions
from .sentiment import sentiment_from_logits
from .util import distinct_by

#: Days before a rating action whose news counts for it.
LEAD_DAYS = 90


def sentiment_before_actions(ratings: DataFrame, news: DataFrame, logits: DataFrame,
                             days: int = LEAD_DAYS) -> DataFrame:
    """Each rating action with the news sentiment of the ``days`` days before it.

    News of the action's own day is left out.  ``news_agrees`` tells whether the
    mean label points the way the rating went; it is NULL without scored news,
    for neutral news, and unless the rating rose or fell.

    Articles and actions are reduced to one row per company and day before the
    moving sum, so the company with the most news has no more rows there than
    the calendar has days.
    """
    labels = sentiment_from_logits(logits).filter(F.col("sentiment").isNotNull())
    articles = distinct_articles(news.select("article_id", "company_id", "date"))
    scored = labels.join(articles, "article_id").groupBy("company_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label_value(F.col("sentiment"))).alias("total"))
    action_days = ratings.select("company_id", "date").distinct().withColumn("has_action", F.lit(True))
    before = Window.partitionBy("company_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    by_day = (scored.join(action_days, ["company_id", "date"], "full")
              .select("company_id", "date", "has_action",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_scored"),
                      F.sum("total").over(before).alias("total"))
              .filter("has_action")
              .select("company_id", "date", "n_scored", (F.col("total") / F.col("n_scored")).alias("avg_sentiment")))
    direction = F.when(F.col("rating_change") == "upgrade", 1).when(F.col("rating_change") == "downgrade", -1)
    lean = direction * F.signum("avg_sentiment")
    return (rating_actions(ratings).join(by_day, ["company_id", "date"], "left")
            .select("action_id", "company_id", "date", "rating_change", "n_scored", "avg_sentiment",
                    F.when(lean != 0, lean > 0).alias("news_agrees")))


def newest_predictions(predictions: DataFrame) -> DataFrame:
    """``company_id, predicted_rating`` of each company's newest stored prediction."""
    return predictions.groupBy("company_id").agg(
        F.max_by("predicted_rating", F.struct("scored_at", "prediction_id")).alias("predicted_rating"))


def company_overview(companies: DataFrame, ratings: DataFrame, calibrated: DataFrame, sentiment: DataFrame,
                     topic_mix: DataFrame) -> DataFrame:
    """One row per company: current rating, newest prediction, news sentiment and main topic.

    ``calibrated`` holds one calibrated prediction per company.  ``gap`` counts the
    steps from the rating to it; above 0 the model sees the company weaker.  What
    a company lacks is NULL.  Each part has one row per company before it joins.
    """
    changes = rating_actions(ratings).groupBy("company_id").agg(
        F.max_by("rating_change", F.struct("date", "action_id")).alias("last_change"))
    main_topic = topic_mix.groupBy("company_id").agg(
        F.min_by("primary_topic", F.struct(-F.col("articles"), "primary_topic")).alias("main_topic"))
    current = latest_rating(ratings).select("company_id", "rating", F.col("date").alias("rating_date"))
    predicted = calibrated.select("company_id", F.col("original_rating").alias("predicted_rating"),
                                  "calibrated_rating")
    out = distinct_by(companies.select("company_id", "industry"), "company_id")
    for part in (current, changes, predicted, sentiment.select("company_id", "n_scored", "avg_sentiment"), main_topic):
        out = out.join(part, "company_id", "left")
    return out.select(
        "company_id", "industry", "rating", "rating_date", "last_change", "predicted_rating", "calibrated_rating",
        (scale_index(F.col("calibrated_rating")) - scale_index(F.col("rating"))).alias("gap"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "avg_sentiment", "main_topic")
