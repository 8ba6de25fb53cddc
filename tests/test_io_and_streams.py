"""CSV round trip, loaders and streaming results against their batch versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.plans import jobs, streaming_jobs
from creditlens.sources import tables
from creditlens.streaming import streams
from helpers import spark_rows


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up article rows with quotes, commas, line breaks, tabs and non-ASCII text.
    rows = [("A1", "C1", dt.date(2025, 1, 2), 'He said "hi", then\r\nleft', " lead space\t",
             "Zürich 利润", None, None, None, 3, dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
            ("A1", "C1", dt.date(2025, 1, 2), 'He said "hi", then\r\nleft', " lead space\t",
             "Zürich 利润", None, None, None, 3, dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
            ("A2", "C2", dt.date(2024, 2, 29), None, "NA", "None", "nan", "", "x\ny", None, None)]
    df = spark.createDataFrame(rows, tables.SCHEMAS["news_articles"])
    out = tables.write_csv(df, str(tmp_path / "news"))
    back = tables.read_csv(spark, out, df.schema)
    cols = df.columns
    # An empty string may read back as NULL; nothing else may change.
    got = spark_rows(back, cols)
    assert got in (spark_rows(df, cols), spark_rows(df.replace("", None), cols))


def test_loader_requires_columns(spark, tmp_path):
    df = spark.createDataFrame([("C1", "x")], "company_id string, industry string")
    df.write.parquet(str(tmp_path / "companies.parquet"))
    with pytest.raises(ValueError, match="size"):
        tables.load_companies(spark, str(tmp_path))


def test_streams_equal_batch(spark, odd):
    batch = jobs.sentiment_features(spark, odd)
    stream = streaming_jobs.stream_company_sentiment(spark, odd)
    cols = batch.columns
    assert spark_rows(stream, cols) == spark_rows(batch, cols)
    batch_t = jobs.classify_topics(spark, odd)
    stream_t = streaming_jobs.stream_topic_classification(spark, odd)
    cols = batch_t.columns
    assert spark_rows(stream_t, cols) == spark_rows(batch_t, cols)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_write_tables_on_real_rows(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    news = tables.load_news(spark, folder)
    back = jobs.write_tables(spark, folder)
    cols = news.columns
    assert spark_rows(back, cols) == spark_rows(news.replace("", None), cols)


def test_stream_resumes_without_double_counting(spark, odd, tmp_path):
    # Split the logits into two arrivals; the second repeats some rows of the first.
    src = tmp_path / "tables"
    logits = tables.read_table(spark, odd, "sentiment_logits")
    first = logits.filter("substring(article_id, -1, 1) < '5'")
    second = logits.filter("substring(article_id, -1, 1) >= '5'").unionByName(first.limit(50))
    # Three files, read one per trigger: the first run already spans several micro-batches.
    first.repartition(3).write.parquet(str(src / "sentiment_logits.parquet"))
    tables.read_table(spark, odd, "news_articles").write.parquet(str(src / "news_articles.parquet"))
    state = str(tmp_path / "state")
    streaming_jobs.stream_company_sentiment(spark, str(src), folder=state)
    second.write.mode("append").parquet(str(src / "sentiment_logits.parquet"))
    resumed = streaming_jobs.stream_company_sentiment(spark, str(src), folder=state)
    batch = jobs.sentiment_features(spark, odd)
    cols = batch.columns
    assert spark_rows(resumed, cols) == spark_rows(batch, cols)


def test_topic_stream_resumes(spark, odd, tmp_path):
    src = tmp_path / "tables"
    replies = tables.read_table(spark, odd, "topic_replies")
    first = replies.filter("request_id % 2 = 0")
    second = replies.filter("request_id % 2 = 1")
    first.repartition(3).write.parquet(str(src / "topic_replies.parquet"))
    state = str(tmp_path / "state")
    streaming_jobs.stream_topic_classification(spark, str(src), folder=state)
    second.write.mode("append").parquet(str(src / "topic_replies.parquet"))
    resumed = streaming_jobs.stream_topic_classification(spark, str(src), folder=state)
    batch = jobs.classify_topics(spark, odd)
    cols = batch.columns
    assert spark_rows(resumed, cols) == spark_rows(batch, cols)


def test_many_files_arrive_in_few_batches(spark, odd, tmp_path):
    src, state = tmp_path / "tables", str(tmp_path / "state")
    replies = tables.read_table(spark, odd, "topic_replies")
    replies.repartition(20).write.parquet(str(src / "topic_replies.parquet"))
    found = streaming_jobs.stream_topic_classification(spark, str(src), folder=state)
    batch = jobs.classify_topics(spark, odd)
    assert spark_rows(found, batch.columns) == spark_rows(batch, batch.columns)
    assert spark.read.parquet(f"{state}/table/_versions").count() <= streaming_jobs.BATCHES


def test_articles_of_a_sentiment_stream_are_not_broadcast(spark, odd, tmp_path):
    query = streams.start_company_sentiment(streaming_jobs._stream(spark, odd, "sentiment_logits"),
                                            tables.read_table(spark, odd, "news_articles"), str(tmp_path / "t"), str(tmp_path / "c"))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_loaders_bind_by_name_and_keep_extras(spark, tmp_path):
    # Made-up rating rows written with columns in another order plus an extra column.
    df = spark.createDataFrame(
        [("A", "2025-01-02", 7, "BBB", "C1", "note")],
        "rating string, date string, action_id long, review_type string, company_id string, "
        "analyst string")
    df.write.parquet(str(tmp_path / "credit_ratings.parquet"))
    out = tables.load_ratings(spark, str(tmp_path))
    assert out.columns[:8] == ["action_id", "company_id", "date", "rating", "outlook", "rationale",
                               "previous_rating", "review_type"]
    assert out.columns[8:] == ["analyst"]
    row = out.first()
    assert (row["action_id"], row["company_id"], row["rating"], row["date"].isoformat(),
            row["outlook"], row["analyst"]) == (7, "C1", "A", "2025-01-02", None, "note")


def test_csv_tables_bind_by_name_and_keep_extras(spark, tmp_path):
    # Made-up rows, with a comma, a quote and a line break inside one value.
    (tmp_path / "ratings.csv").write_text(
        'rating,analyst,date,company_id,action_id,rationale\n'
        'A,note,2025-01-02,C1,7,"strong, ""stable""\nbusiness"\nBB+,,2025-02-03,C2,,\n')
    out = tables.load_csv(spark, str(tmp_path / "ratings.csv"), "credit_ratings")
    assert out.schema[:8] == tables.SCHEMAS["credit_ratings"] and out.columns[8:] == ["analyst"]
    rows = out.select("action_id", F.col("date").cast("string"), "company_id", "rating", "rationale", "analyst")
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[2]) == [
        (7, "2025-01-02", "C1", "A", 'strong, "stable"\nbusiness', "note"),
        (None, "2025-02-03", "C2", "BB+", None, None)]
    with pytest.raises(ValueError, match="missing required columns"):
        tables.load_csv(spark, str(tmp_path / "ratings.csv"), "companies")
