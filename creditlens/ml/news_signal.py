"""News sentiment and topics as extra inputs of the rating model."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.replies import TOPICS
from ..operators.combine import distinct_articles
from ..operators.sentiment import FEATURE_COLUMNS, sentiment_features
from ..operators.topics import classify_topics, company_topic_mix


def with_news_signal(rows: DataFrame, news: DataFrame, logits: DataFrame, replies: DataFrame) -> DataFrame:
    """Prepared ``rows`` whose ``features`` also hold each company's news sentiment and topic shares.

    Only articles dated before ``label_date`` count, so the label can't leak in.
    Companies without such articles get zeros and a flag that tells them from
    companies with neutral news.
    """
    dates = rows.select("company_id", "label_date")
    earlier = (distinct_articles(news.select("article_id", "company_id", "date"))
               .join(dates, "company_id").filter(F.col("date") < F.col("label_date")))
    sentiment = sentiment_features(logits, earlier).withColumn("is_scored", F.lit(1.0))
    topics = (company_topic_mix(classify_topics(replies), earlier).groupBy("company_id")
              .pivot("primary_topic", TOPICS).agg(F.first("share")).withColumn("is_classified", F.lit(1.0)))
    added = [*FEATURE_COLUMNS, "is_scored", *TOPICS, "is_classified"]
    out = (rows.select("company_id", "split", "label", "label_index", F.col("features").alias("_base"))
           .join(sentiment, "company_id", "left").join(topics, "company_id", "left"))
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in added})
    return (VectorAssembler(inputCols=["_base", *added], outputCol="features").transform(out)
            .select("company_id", "split", "label", "label_index", "features"))
