"""Results do not depend on row order or on how the input files are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.plans import jobs, modeling
from helpers import TABLES, spark_rows

CHECKED = {
    "latest_rating": jobs.latest_rating,
    "rating_actions": jobs.rating_actions,
    "point_in_time_history": jobs.point_in_time_history,
    "forward_fill": jobs.forward_fill,
    "prepare_metrics": jobs.prepare_metrics,
    "sentiment_features": jobs.sentiment_features,
    "classify_topics": jobs.classify_topics,
    "news_by_company": jobs.news_by_company,
    "normalize_text": jobs.normalize_text,
    "tfidf_features": jobs.tfidf_features,
    "split_dataset": modeling.split_dataset,
    "training_labels": modeling.training_labels_job,
    "encode_categories": jobs.encode_categories,
    "calibrate_with_news_sentiment": modeling.calibrate_with_news_sentiment,
}


@pytest.fixture(scope="module")
def shuffled(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shuffled")
    for t in TABLES:
        df = spark.read.parquet(f"{odd}/{t}.parquet")
        df.repartition(5).orderBy(F.rand(11)).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_same_rows_after_shuffling(spark, odd, shuffled, name):
    a = CHECKED[name](spark, odd)
    b = CHECKED[name](spark, shuffled)
    cols = a.columns
    assert spark_rows(a, cols) == spark_rows(b, cols)
