"""News enrichment jobs with user-supplied models: sentiment and topics.

Both jobs write their per-article results keyed by ``article_id`` before
reporting on them, so a re-run can skip articles that already have a result
and Spark's task retries never call the model twice for a reported row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.combine import distinct_articles
from ..operators.sentiment import FEATURE_COLUMNS, aggregate_sentiment
from ..operators.topics import classify_topics, render_topic_prompts, topic_distribution
from ..functions.sentiment import label_columns
from ..session import read_if_present
from .calls import BackendFactory, complete_prompts, exponential_wait, score_texts


def score_sentiment(news: DataFrame, backend_factory: BackendFactory, batch_size: int = 32,
                    partitions: int | None = None, wait=exponential_wait) -> DataFrame:
    """Score each distinct article: logits, label, confidence and class probabilities."""
    arts = distinct_articles(news.select("article_id", "company_id", "text"))
    scored = score_texts(arts, backend_factory, "text", batch_size=batch_size,
                         wait=wait, partitions=partitions)
    cols = label_columns(F.col("logit_negative"), F.col("logit_neutral"), F.col("logit_positive"))
    return scored.select("article_id", "company_id", "logit_negative", "logit_neutral",
                         "logit_positive", cols["sentiment"].alias("sentiment"),
                         cols["confidence"].alias("confidence"), cols["scores"].alias("scores"),
                         "error")


def news_sentiment_report(news: DataFrame, backend_factory: BackendFactory, folder: str,
                          batch_size: int = 32, partitions: int | None = None) -> DataFrame:
    """Score every article, store the scores under ``folder/article_sentiment`` and
    return per-company sentiment features (written to ``folder/company_sentiment``).

    ``folder`` must be new: existing results are never replaced.
    """
    scores = score_sentiment(news, backend_factory, batch_size, partitions)
    scores.write.mode("errorifexists").parquet(f"{folder}/article_sentiment")
    stored = news.sparkSession.read.parquet(f"{folder}/article_sentiment")
    feats = aggregate_sentiment(stored.filter(F.col("sentiment").isNotNull())) \
        .select("company_id", *FEATURE_COLUMNS)
    feats.write.mode("errorifexists").parquet(f"{folder}/company_sentiment")
    return news.sparkSession.read.parquet(f"{folder}/company_sentiment")


def request_topics(news: DataFrame, backend_factory: BackendFactory,
                   done: DataFrame | None = None, partitions: int | None = None,
                   pause: float = 0.0, wait=exponential_wait) -> DataFrame:
    """Ask the model for a topic reply for each article without a stored reply.

    Returns ``request_id, article_id, reply, attempts, error, replied_at``
    rows.  The request id hashes the article id with a tag unique to this
    run, so a rerun after a stop adds new ids instead of overwriting old ones.
    """
    prompts = render_topic_prompts(news)
    if done is not None:
        answered = done.filter(F.col("reply").isNotNull()).select("article_id").distinct()
        prompts = prompts.join(answered, "article_id", "left_anti")
    completed = complete_prompts(prompts, backend_factory, "prompt", max_attempts=3,
                                 wait=wait, pause=pause, partitions=partitions)
    run_tag = F.lit(uuid.uuid4().hex)
    return completed.select(
        F.xxhash64("article_id", run_tag).alias("request_id"), "article_id", "reply",
        "attempts", "error", F.current_timestamp().cast("timestamp_ntz").alias("replied_at"))


def news_topic_report(news: DataFrame, backend_factory: BackendFactory, folder: str,
                      partitions: int | None = None, pause: float = 0.0,
                      wait=exponential_wait) -> DataFrame:
    """Classify every article's topic, store replies and classifications under
    ``folder`` and return the topic distribution.

    Replies already stored under ``folder/topic_replies`` are reused: only
    articles without a non-NULL reply are asked again.  New replies are
    appended; each run writes its classifications to a new
    ``folder/topic_classifications/run=<id>`` folder, so nothing is replaced.
    """
    spark = news.sparkSession
    replies_path = f"{folder}/topic_replies"
    done = read_if_present(spark, replies_path)
    fresh = request_topics(news, backend_factory, done, partitions, pause, wait)
    fresh.write.mode("append").parquet(replies_path)
    stored = spark.read.parquet(replies_path)
    classified = classify_topics(stored)
    run_folder = f"{folder}/topic_classifications/run={uuid.uuid4().hex}"
    classified.write.mode("errorifexists").parquet(run_folder)
    return topic_distribution(spark.read.parquet(run_folder))
