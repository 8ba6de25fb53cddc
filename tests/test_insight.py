"""Backtest, news before ratings, company report, CSV import and screening, on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from creditlens.operators.insight import company_overview, sentiment_before_actions
from creditlens.plans import jobs
from creditlens.sources import intake, tables

RATINGS = "action_id long, company_id string, date date, rating string, rationale string"
HISTORY = "reading_id long, indicator string, date date, value double"


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame([
        (1, "market_volatility", date(2026, 1, 1), 10.0), (2, "market_volatility", date(2026, 1, 1), 5.0),
        (3, "market_volatility", date(2026, 1, 3), None), (4, "economic_growth", date(2026, 1, 5), -5.0),
        (5, "inflation", date(2025, 1, 1), 100.0)], HISTORY)


def test_news_counts_from_ninety_days_to_one_day_before(spark):
    ratings = spark.createDataFrame([
        (1, "A", date(2026, 1, 1), "BBB", None), (2, "A", date(2026, 4, 1), "A", None),
        (3, "A", date(2026, 4, 1), "BB", None), (4, "B", date(2026, 4, 1), "A", None)], RATINGS)
    news = spark.createDataFrame([
        ("on the first day", "A", date(2026, 1, 1)), ("ninety", "A", date(2026, 1, 1)),
        ("eve", "A", date(2026, 3, 31)), ("same day", "A", date(2026, 4, 1)), ("eve", "A", date(2026, 3, 31)),
        ("unscored", "A", date(2026, 3, 1)), ("too old", "A", date(2025, 12, 31))],
        "article_id string, company_id string, date date")
    up, down = (0.0, 0.0, 5.0), (5.0, 0.0, 0.0)
    logits = spark.createDataFrame(
        [("on the first day", *up), ("ninety", *up), ("eve", *down), ("same day", *down), ("unscored", None, 0.0, 0.0),
         ("too old", *down), ("eve", *down)],
        "article_id string, logit_negative double, logit_neutral double, logit_positive double")
    rows = sentiment_before_actions(ratings, news, logits).orderBy("action_id").collect()
    third = pytest.approx(1 / 3)
    assert [tuple(r)[3:] for r in rows] == [
        ("no change", 1, -1.0, None), ("upgrade", 3, third, True), ("downgrade", 3, third, False),
        ("no change", 0, None, None)]


def test_overview_keeps_companies_without_data(spark):
    companies = spark.createDataFrame([("A", "energy"), ("A", "energy"), ("B", None)], "company_id string, industry string")
    ratings = spark.createDataFrame([(1, "A", date(2026, 1, 1), "A", None), (2, "A", date(2026, 1, 2), "NR", None)], RATINGS)
    calibrated = spark.createDataFrame([("A", "BBB+", "BBB")],
                                       "company_id string, original_rating string, calibrated_rating string")
    sentiment = spark.createDataFrame([("A", 2, 0.5)], "company_id string, n_scored long, avg_sentiment double")
    mix = spark.createDataFrame([("A", "regulatory", 2), ("A", "earnings", 2), ("A", "others", 1)],
                                "company_id string, primary_topic string, articles long")
    rows = company_overview(companies, ratings, calibrated, sentiment, mix).orderBy("company_id").collect()
    assert [tuple(r) for r in rows] == [
        ("A", "energy", "NR", date(2026, 1, 2), None, "BBB+", "BBB", None, 2, 0.5, "earnings"),
        ("B", None, None, None, None, None, None, None, 0, None, None)]


def test_report_has_one_row_per_company(spark, odd):
    rows = jobs.company_credit_report(spark, odd).select("company_id").collect()
    known = spark.read.parquet(f"{odd}/companies.parquet").select("company_id").distinct().count()
    assert len(rows) == len(set(rows)) == known


def test_csv_exports_load_as_stored(spark, odd, tmp_path):
    for name in intake.SOURCE_TABLES:
        stored = tables.read_table(spark, odd, name)
        if name == "news_articles":  # made-up text that CSV readers tend to spoil
            hard = stored.limit(1).toDF(*stored.columns).selectExpr(
                *[f"' a,\"b\"\\r\\nc\\n, NA \\\\ é ' as {c}" if c == "text" else "'null' as author" if c == "author" else c
                  for c in stored.columns])
            stored = stored.unionByName(hard)
        stored.write.parquet(f"{tmp_path}/in/{name}.parquet")
        tables.write_csv(stored.select(*reversed(stored.columns)), f"{tmp_path}/csv/{name}")
    profile = {(r["table_name"], r["column_name"]): r
               for r in intake.import_csv_tables(spark, f"{tmp_path}/csv", f"{tmp_path}/out").collect()}
    for name in intake.SOURCE_TABLES:
        before, after = (spark.read.parquet(f"{tmp_path}/{side}/{name}.parquet") for side in ("in", "out"))
        before = before.replace("", None)
        assert after.dtypes == before.dtypes
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
        assert profile[name, "company_id"]["row_count"] == before.count()
    assert profile["news_articles", "date"]["data_type"] == "date"


def test_a_wrong_date_or_a_missing_column_stops_the_import(spark, tmp_path):
    rows = spark.createDataFrame([("A", "soon", "BB")], "company_id string, date string, rating string")
    tables.write_csv(rows, f"{tmp_path}/dates")
    with pytest.raises(Exception, match="soon"):
        tables.load_csv(spark, f"{tmp_path}/dates", "credit_ratings").collect()
    tables.write_csv(rows.drop("rating"), f"{tmp_path}/columns")
    with pytest.raises(ValueError, match="rating"):
        tables.load_csv(spark, f"{tmp_path}/columns", "credit_ratings")


def test_usable_rows_pass_the_screening_again(spark, odd, tmp_path):
    first = jobs.quarantine_sources(spark, odd, f"{tmp_path}/first").collect()
    for name in intake.SOURCE_TABLES:
        stored = spark.read.parquet(f"{odd}/{name}.parquet").count()
        assert sum(r["row_count"] for r in first if r["table_name"] == name) == stored
    again = jobs.quarantine_sources(spark, f"{tmp_path}/first/usable", f"{tmp_path}/again").collect()
    assert {r["status"] for r in again} == {"ok"}
