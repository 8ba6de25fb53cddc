"""TF-IDF, document normalisation and seeded splits on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.functions.text import tokens
from creditlens.operators import text_features
from creditlens.operators.combine import company_documents
from creditlens.operators.split import assign_splits


def test_tfidf_worked_example(spark):
    news = spark.createDataFrame([("A1", "C1", "profit rose profit"), ("A2", "C2", "profit fell")],
                                 "article_id string, company_id string, text string")
    counts = text_features.term_counts(news)
    vocab = text_features.fit_vocabulary(counts, 2)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["profit"] == pytest.approx(1.0)
    assert idf["rose"] == pytest.approx(1.405465, abs=1e-6)
    w = {(r["company_id"], r["term"]): r["weight"]
         for r in text_features.tfidf_weights(counts, vocab).collect()}
    assert w[("C1", "profit")] == pytest.approx(0.818180, abs=1e-6)
    assert w[("C1", "rose")] == pytest.approx(0.574962, abs=1e-6)


def test_terms_of_a_company_in_parts_are_counted_like_tokens(spark, monkeypatch):
    monkeypatch.setattr(text_features, "TASK_ARTICLES", 3)
    monkeypatch.setattr(text_features, "HELD_COUNTS", 5)
    # Made-up article texts: one company with many articles, repeats, typographic signs, other scripts and nulls.
    texts = ["Profit\u2014rose \u201cagain\u201d in Q3", "\u039f\u0394\u039f\u03a3'A \u0130stanbul a_b x \u4fe1\u7528\u3002\u4fe1\u7528", None, "the profit", "", "x\u00a0yz\u2019s 12"]
    rows = [(f"A{k}", "C1" if k % 5 else None if k % 2 else "C2", texts[k % 6]) for k in range(40)]
    news = spark.createDataFrame(rows + rows[:9], "article_id string, company_id string, text string")
    single = news.distinct().select("company_id", F.explode(tokens(F.col("text"))).alias("term"))
    expected = single.filter("term != 'the'").groupBy("company_id", "term").count()
    found = text_features.term_counts(news, stop_words=["the"])
    assert found.count() > 12 and sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)


def test_documents_are_normalised(spark):
    # Made-up article texts with odd white space, case and a NULL text.
    news = spark.createDataFrame(
        [("A2", "C1", "Second\r\n\tPART two  "), ("A1", "C1", "  Ärger  First"),
         ("A1", "C1", "  Ärger  First"), ("A3", "C1", None)],
        "article_id string, company_id string, text string")
    doc = company_documents(news).first()["document"]
    assert doc == "ärger first second part two"
    assert doc == doc.lower() and "  " not in doc


def test_split_sizes_and_stability(spark):
    keys = spark.createDataFrame([(f"K{i:05d}",) for i in range(1003)], "k string")
    a = {r["k"]: r["split"] for r in assign_splits(keys, "k", seed=42).collect()}
    sizes = {s: sum(v == s for v in a.values()) for s in ("train", "validation", "test")}
    assert sizes == {"train": 802, "validation": 100, "test": 101}
    shuffled = keys.repartition(7).orderBy(F.rand(1))
    b = {r["k"]: r["split"] for r in assign_splits(shuffled, "k", seed=42).collect()}
    assert a == b
    c = {r["k"]: r["split"] for r in assign_splits(keys, "k", seed=7).collect()}
    assert a != c
