"""Structured Streaming jobs: company sentiment and topic classifications.

Both keep their state in Spark's state store under a checkpoint location, so
a stopped query resumes from saved progress: an article counted once is
never counted again, whichever batch its repeat arrives in.  Results go to
keyed tables maintained with :func:`upsert`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.replies import parse_topic_reply
from ..functions.sentiment import label_columns
from ..operators.combine import distinct_articles
from ..operators.sentiment import FEATURE_COLUMNS, aggregate_sentiment
from ..session import checkpointed
from .upsert import upsert


def company_sentiment_stream(logits: DataFrame, news: DataFrame) -> DataFrame:
    """Streaming per-company sentiment features from a stream of logits.

    ``logits`` is a streaming DataFrame; ``news`` a static table giving each
    article's company.  Repeats of an article are dropped with keyed state,
    so each distinct article counts once.
    """
    first = logits.dropDuplicates(["article_id"])
    cols = label_columns(F.col("logit_negative"), F.col("logit_neutral"), F.col("logit_positive"))
    labels = first.select("article_id", cols["sentiment"].alias("sentiment"),
                          cols["confidence"].alias("confidence")) \
        .filter(F.col("sentiment").isNotNull())
    owners = checkpointed(distinct_articles(news.select("article_id", "company_id")))  # once, not per batch
    # A broadcast would send all articles through the driver in every batch.
    return aggregate_sentiment(labels.join(owners.hint("merge"), "article_id", "inner")) \
        .select("company_id", *FEATURE_COLUMNS)


def start_company_sentiment(logits: DataFrame, news: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Run :func:`company_sentiment_stream`, upserting changed companies into ``table``."""
    agg = company_sentiment_stream(logits, news)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert(df, bid, table, ["company_id"])))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def topic_choice_stream(replies: DataFrame) -> DataFrame:
    """Per article: the non-NULL reply with the greatest request id seen so far,
    and the greatest request id overall."""
    ok = F.when(F.col("reply").isNotNull(), F.struct("request_id", "reply"))
    return replies.groupBy("article_id").agg(F.max(ok).alias("_ok"),
                                             F.max("request_id").alias("_any"))


def _classify_batch(batch: DataFrame) -> DataFrame:
    chosen = batch.select("article_id",
                          F.coalesce(F.col("_ok.request_id"), F.col("_any")).alias("request_id"),
                          F.col("_ok.reply").alias("reply"))
    return chosen.select("article_id", "request_id", parse_topic_reply(F.col("reply")).alias("_p")) \
        .select("article_id", "request_id", "_p.*")


def start_topic_classification(replies: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Parse arriving topic replies and upsert one classification per article."""
    agg = topic_choice_stream(replies)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert(_classify_batch(df), bid, table, ["article_id"])))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
