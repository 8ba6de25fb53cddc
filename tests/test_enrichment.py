"""Batched model calls: retries, failures, junk replies and resuming a topic run.

Every backend here is a made-up stand-in defined for the test.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from creditlens.enrichment import calls, reports
from creditlens.sources import tables


# The stand-in backends below run on executors; ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flaky_backend():
    """Made-up model: fails the first call for each prompt, then answers."""
    seen: set = set()

    def answer(prompts):
        p = prompts[0]
        if p not in seen:
            seen.add(p)
            raise TimeoutError("made-up timeout")
        return [f"PRIMARY: 2\nCONFIDENCE: 0.7\nSECONDARY: none\nKEYWORDS: a, b"]
    return answer


def dead_backend():
    """Made-up model that always fails."""
    def answer(prompts):
        raise ConnectionError("made-up outage")
    return answer


def junk_backend():
    """Made-up model that answers with prose only."""
    return lambda prompts: ["I think this is about markets." for _ in prompts]


def _prompts(spark, n=6):
    return spark.createDataFrame([(f"A{i}", f"prompt {i}") for i in range(n)],
                                 "article_id string, prompt string")


def no_wait(attempt):
    return 0.0


def test_retry_then_success(spark):
    out = calls.complete_prompts(_prompts(spark), flaky_backend, wait=no_wait).collect()
    assert all(r["attempts"] == 2 and r["reply"].startswith("PRIMARY") and r["error"] is None
               for r in out)


def test_permanent_failure_is_marked_not_raised(spark):
    out = calls.complete_prompts(_prompts(spark), dead_backend, wait=no_wait).collect()
    assert len(out) == 6
    assert all(r["attempts"] == 3 and r["reply"] is None and "outage" in r["error"] for r in out)


def test_junk_reply_is_kept_and_parses_to_others(spark):
    out = calls.complete_prompts(_prompts(spark), junk_backend, wait=no_wait)
    from creditlens.functions.replies import parse_topic_reply
    parsed = out.select(parse_topic_reply(F.col("reply")).alias("p")).collect()
    assert all(r["p"]["primary_topic"] == "others" and r["p"]["confidence"] == 0.0 for r in parsed)


def _news(spark):
    rows = [(f"ART{i}", "C1", dt.date(2026, 1, i + 1), None, f"text {i}", None, None, None, None,
             None, None) for i in range(5)]
    return spark.createDataFrame(rows, tables.SCHEMAS["news_articles"])


def test_topic_run_resumes_without_reasking(spark, tmp_path):
    news = _news(spark)
    folder = str(tmp_path / "topics")
    first = reports.news_topic_report(news, dead_backend, folder, wait=no_wait).collect()
    assert [(r["primary_topic"], r["articles"]) for r in first] == [("others", 5)]
    reports.news_topic_report(news, junk_backend, folder, wait=no_wait)
    stored = spark.read.parquet(f"{folder}/topic_replies")
    assert stored.filter(F.col("reply").isNotNull()).count() == 5
    # A third run has nothing left to ask: the always-failing model is never called.
    reports.news_topic_report(news, dead_backend, folder, wait=no_wait)
    again = spark.read.parquet(f"{folder}/topic_replies")
    assert again.count() == stored.count()
    # Each run keeps its own classifications; every run classified all five articles.
    runs = spark.read.parquet(f"{folder}/topic_classifications").groupBy("run").count().collect()
    assert len(runs) == 3 and all(r["count"] == 5 for r in runs)


def test_sentiment_scores_batches(spark):
    def backend():
        return lambda texts: [(1.0, 0.0, float(len(t))) for t in texts]
    out = reports.score_sentiment(_news(spark), backend, batch_size=2).collect()
    assert len(out) == 5 and all(r["sentiment"] == "positive" for r in out)


def test_sentiment_batch_failure_falls_back_to_rows(spark):
    def backend():
        """Made-up scorer: rejects any batch holding 'text 3', and that text alone."""
        def score(texts):
            if "text 3" in texts:
                raise ValueError("made-up rejection")
            return [(0.0, 1.0, 0.0) for _ in texts]
        return score
    scored = reports.score_sentiment(_news(spark), backend, batch_size=2, wait=no_wait)
    out = {r["article_id"]: r for r in scored.collect()}
    assert out["ART3"]["sentiment"] is None and "rejection" in out["ART3"]["error"]
    assert all(out[a]["sentiment"] == "neutral" for a in out if a != "ART3")


def test_each_generation_request_is_sent_once(spark):
    from creditlens.enrichment import generation
    calls_made = spark.sparkContext.accumulator(0)

    def backend():
        """Made-up generator that counts its calls and answers with a tagged article."""
        def answer(prompts):
            calls_made.add(len(prompts))
            return ["HEADLINE: Made Up\nSOURCE: Desk\nAUTHOR: A\nCATEGORY: Note\nARTICLE: Body."
                    for _ in prompts]
        return answer

    companies = spark.createDataFrame([("C1",), ("C2",), ("C2",)], "company_id string")
    out = generation.generate_articles(companies, backend, per_company=3).collect()
    assert len(out) == 6 and calls_made.value == 6
    assert all(r["status"] == "ok" and r["url"].startswith("https://www.desk.com/news/") for r in out)


def test_generated_tables_are_written_once_as_csv(spark, tmp_path):
    from creditlens.enrichment import generation
    calls_made = spark.sparkContext.accumulator(0)

    def backend():
        """Made-up generator answering every kind of request and counting calls."""
        import json

        def answer(prompts):
            calls_made.add(len(prompts))
            out = []
            for p in prompts:
                if "profile" in p:
                    out.append(json.dumps({"industry": "energy", "size": "small", "country": "X"}))
                elif "financial metrics for" in p:
                    out.append(json.dumps({k: 0.5 for k in [
                        "revenue", "debt_ratio", "current_ratio", "quick_ratio", "roa", "roe",
                        "operating_margin", "ebitda_margin", "net_profit_margin",
                        "asset_turnover"]}))
                elif "credit rating" in p:
                    out.append(json.dumps({"rating": "BBB", "outlook": "stable"}))
                else:
                    out.append("HEADLINE: H\nSOURCE: S\nAUTHOR: A\nCATEGORY: C\nARTICLE: line one\nline two")
            return out
        return answer

    ids = spark.createDataFrame([("C1",), ("C2",)], "company_id string")
    summary = {r["table_name"]: r["row_count"] for r in
               generation.generate_dataset(ids, backend, str(tmp_path / "gen"), per_company=2).collect()}
    assert summary == {"companies": 2, "news_articles": 4, "financial_metrics": 2, "credit_ratings": 2}
    assert calls_made.value == 2 + 4 + 2 + 2
    body = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"') \
        .csv(str(tmp_path / "gen" / "news_articles")).select("text").first()[0]
    assert body == "line one\nline two"


def test_metrics_asked_once_per_company(spark):
    import json

    from creditlens.enrichment import generation
    calls_made = spark.sparkContext.accumulator(0)

    def backend():
        """Made-up generator returning fixed metrics and counting its calls."""
        def answer(prompts):
            calls_made.add(len(prompts))
            return [json.dumps({k: 0.2 for k in [
                "revenue", "debt_ratio", "current_ratio", "quick_ratio", "roa", "roe",
                "operating_margin", "ebitda_margin", "net_profit_margin", "asset_turnover"]})
                for _ in prompts]
        return answer

    profiles = spark.createDataFrame([("C1", "small", "energy"), ("C1", "small", "energy"),
                                      ("C2", None, None)],
                                     "company_id string, size string, industry string")
    out = generation.generate_metrics(profiles, backend).collect()
    assert calls_made.value == 2 and len(out) == 2
    assert all(r["status"] == "ok" and r["interest_coverage_ratio"] == 1.0 for r in out)
