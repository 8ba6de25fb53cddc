"""Laws that hold on any data, and plan checks that keep jobs in the JVM."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.functions.scale import RATING_SCALE, shift_notches
from creditlens.plans import jobs, modeling


@settings(max_examples=25, deadline=None)
@given(st.sampled_from(RATING_SCALE),
       st.lists(st.floats(min_value=-40, max_value=40, allow_nan=False), min_size=2, max_size=6))
def test_notch_moves_are_monotone_and_bounded(spark, rating, adjustments):
    adjustments = sorted(adjustments)
    df = spark.createDataFrame([(rating, a) for a in adjustments], "rating string, adj double")
    out = [r["s"] for r in df.select(shift_notches(F.col("rating"), F.col("adj")).alias("s"))
           .collect()]
    idx = [RATING_SCALE.index(x) for x in out]
    assert idx == sorted(idx)
    assert all(0 <= i <= 21 for i in idx)
    start = RATING_SCALE.index(rating)
    # Truncation applies to index + adjustment, so a move can exceed |a| by less than one notch.
    assert all(abs(i - start) < abs(a) + 1 for i, a in zip(idx, adjustments))


def test_shares_sum_to_one(spark, odd):
    mix = jobs.company_topic_mix(spark, odd).groupBy("company_id").agg(F.sum("share").alias("s"))
    assert all(r["s"] == pytest.approx(1.0) for r in mix.collect())
    dist = jobs.topic_distribution(spark, odd).agg(F.sum("share")).first()[0]
    assert dist == pytest.approx(1.0)
    status = jobs.generation_status_report(spark, odd).groupBy("kind").agg(F.sum("share").alias("s"))
    assert all(r["s"] == pytest.approx(1.0) for r in status.collect())


def test_tfidf_norms_are_one(spark, odd):
    norms = jobs.tfidf_features(spark, odd).groupBy("company_id") \
        .agg(F.sum(F.col("weight") * F.col("weight")).alias("n"))
    assert all(r["n"] == pytest.approx(1.0) for r in norms.collect())


def test_prepared_metrics_are_standardised(spark, odd):
    df = jobs.prepare_metrics(spark, odd)
    for c in ["revenue", "roe", "debt_to_equity", "interest_coverage"]:
        row = df.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).first()
        assert row["m"] == pytest.approx(0.0, abs=1e-9)
        assert row["s"] in (pytest.approx(1.0), pytest.approx(0.0))


JVM_ONLY = ["current_rating_calibrated", "latest_rating", "rating_history", "rating_actions",
            "prepare_metrics", "temporal_features", "point_in_time_history", "combine_data",
            "news_by_company", "normalize_text", "sentiment_features", "classify_topics",
            "company_topic_mix", "parse_article_replies", "tfidf_features", "split_dataset",
            "rating_transition_counts", "encode_categories"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_plans_have_no_python_and_no_global_window(spark, sf001, name):
    fn = getattr(jobs, name, None) or getattr(modeling, name)
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|PythonUDF", plan)
    assert "Window [" not in plan or "Exchange SinglePartition" not in plan


def test_combined_news_lists_are_joined_once_and_never_sorted(spark, sf001):
    plan = jobs.combine_data(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    lists = next(i for i, line in enumerate(plan) if "collect_list" in line)
    depth = re.search(r"\w", plan[lists]).start()
    above = []
    for line in reversed(plan[:lists]):
        at = re.search(r"\w", line).start() if re.search(r"\w", line) else depth
        if at < depth:
            above.append(line.strip(" :+-"))
            depth = at
    assert sum("Join" in line for line in above) == 1
    assert not any(line.startswith(("Sort", "Exchange")) for line in above)


def test_prompts_hold_topics_tags_and_text(spark, odd):
    from creditlens.functions.replies import TOPICS
    from creditlens.sources import tables
    prompts = jobs.render_prompts(spark, odd)
    news = tables.read_table(spark, odd, "news_articles").dropDuplicates(["article_id"])
    rows = prompts.join(news.select("article_id", "text"), "article_id").collect()
    assert len(rows) == news.count()
    for r in rows:
        p = r["prompt"]
        positions = [p.index(f"{i}. {t}:") for i, t in enumerate(TOPICS, start=1)]
        assert positions == sorted(positions)
        assert all(tag in p for tag in ("PRIMARY:", "CONFIDENCE:", "SECONDARY:", "KEYWORDS:"))
        assert (r["text"] or "") in p
