"""Faulty inputs end in an error or a marked row, never in lost rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.functions.replies import parse_json_reply
from creditlens.operators.text_features import term_counts
from creditlens.session import read_if_present
from creditlens.streaming.upsert import read_table, upsert


def test_an_unreadable_version_log_is_an_error(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_table(spark, table) is None
    upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0, table, ["k"])
    upsert(spark.createDataFrame([("b", 2)], "k string, v int"), 1, table, ["k"])
    assert sorted(map(tuple, read_table(spark, table).collect())) == [("a", 1), ("b", 2)]
    (tmp_path / "table" / "_versions" / "part-broken.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="(?i)parquet"):
        upsert(spark.createDataFrame([("c", 3)], "k string, v int"), 2, table, ["k"])


def test_batches_write_their_own_rows_and_merge_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("creditlens.streaming.upsert.BATCHES_BEFORE_MERGE", 2)
    table = str(tmp_path / "table")

    def put(batch_id, *rows):
        upsert(spark.createDataFrame(rows, "k string, v int"), batch_id, table, ["k"])

    def written(batch_id):
        return [spark.read.parquet(str(path)).count() for path in (tmp_path / "table").glob(f"v={batch_id:012d}-*")]

    put(0, ("a", 1), ("b", 1), (None, 1))
    put(1, ("b", 2))
    put(1, ("b", 2))  # replayed after a failure
    assert written(1) == [1, 1]
    put(2, (None, 3), ("c", 3))
    assert written(2) == [4]
    put(2, (None, 3), ("c", 3))
    put(3, ("a", 4))
    assert written(3) == [1]
    assert set(map(tuple, read_table(spark, table).collect())) == {("a", 4), ("b", 2), (None, 3), ("c", 3)}


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad.parquet").write_text("made-up damage")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "bad.parquet"))


def test_odd_json_replies_each_get_a_status(spark):
    """The replies are made up: half a surrogate pair, a number beyond any double, trailing text, two objects."""
    numbers = ["revenue", "debt_ratio", "current_ratio", "quick_ratio", "roa", "roe", "operating_margin",
               "ebitda_margin", "net_profit_margin", "asset_turnover"]
    body = ", ".join(f'"{n}": 1' for n in numbers[1:])
    rows = [(1, '{"rating": "BBB", "outlook": "stable", "rationale": "cut \\ud83d"}', "rating"),
            (2, '{"revenue": ' + "9" * 400 + f", {body}}}", "metrics"),
            (3, '{"revenue": 1, ' + body + "} done", "metrics"), (4, '{"revenue": 1} {"roa": 2}', "metrics"),
            (5, '{"revenue": 1, "revenue": 2, ' + body + "}", "metrics")]
    parsed = spark.createDataFrame(rows, "id int, reply string, kind string").select(
        "id", parse_json_reply(F.col("reply"), F.col("kind")).alias("p")).collect()
    assert {r.id: r.p.status for r in parsed} == {1: "ok", 2: "incomplete", 3: "malformed", 4: "malformed", 5: "ok"}


def test_terms_are_counted_before_companies_are_joined(spark):
    news = spark.createDataFrame([(f"A{k}", "C1" if k % 2 else "C2", "profit warning profit") for k in range(6)],
                                 "article_id string, company_id string, text string")
    found = term_counts(news, spark.createDataFrame([("C1",)], "company_id string"))
    assert {(r.company_id, r.term): r["count"] for r in found.collect()} == {("C1", "profit"): 6, ("C1", "warning"): 3}
