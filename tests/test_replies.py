"""Parsing of captured model replies. Every reply below is made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from creditlens.functions.replies import parse_article_reply, parse_json_reply, parse_topic_reply


def _topic(spark, reply):
    df = spark.createDataFrame([(reply,)], "reply string")
    r = df.select(parse_topic_reply(F.col("reply")).alias("p")).first()["p"]
    return r["primary_topic"], r["confidence"], r["secondary_topics"], r["keywords"]


def test_topic_reply_rules(spark):
    ok = "PRIMARY: 3\nCONFIDENCE: 0.8\nSECONDARY: 5\nKEYWORDS: deal, merger "
    assert _topic(spark, ok) == ("merger_acquisition", 0.8, ["product_launch"], ["deal", "merger"])
    assert _topic(spark, None) == ("others", 0.0, None, None)
    assert _topic(spark, "Sure! here it is") == ("others", 0.0, None, None)
    assert _topic(spark, "primary: 3") == ("others", 0.0, None, None)
    assert _topic(spark, "PRIMARY: three") == ("others", 0.5, None, [])
    assert _topic(spark, "PRIMARY: 15") == ("others", 0.5, None, [])
    assert _topic(spark, "PRIMARY: 0") == ("others", 0.5, None, [])
    assert _topic(spark, "PRIMARY: 2\nCONFIDENCE: high") == ("others", 0.5, None, [])
    assert _topic(spark, "  PRIMARY: 2 \r\nSECONDARY: None\r\nKEYWORDS:") == \
        ("market_performance", 0.0, None, [""])
    assert _topic(spark, "PRIMARY: 1\nPRIMARY: +4\nSECONDARY: 2\nSECONDARY: none") == \
        ("regulatory", 0.0, ["market_performance"], [])
    assert _topic(spark, "PRIMARY: x\nPRIMARY: 4") == ("others", 0.5, None, [])
    assert _topic(spark, "PRIMARY: 14\nCONFIDENCE: 1.5")[:2] == ("others", 1.5)


def _article(spark, reply):
    df = spark.createDataFrame([(reply,)], "reply string")
    return df.select(parse_article_reply(F.col("reply")).alias("p")).first()["p"].asDict()


def test_article_reply_rules(spark):
    reply = ("Here you go\nHEADLINE: Profit Up\nSOURCE: Daily\nAUTHOR:\nCATEGORY: Earnings\n"
             "ARTICLE:  First line.  \nSecond line.\n\n Third.\nSOURCE: Weekly\n")
    r = _article(spark, reply)
    assert r == {"headline": "Profit Up", "source": "Weekly", "author": None,
                 "category": "Earnings", "text": "First line.\nSecond line.\n\n Third.",
                 "status": "ok"}
    assert _article(spark, " HEADLINE: x\nARTICLE: body")["status"] == "failed"
    assert _article(spark, "HEADLINE: \nARTICLE: body")["status"] == "failed"
    assert _article(spark, None)["status"] == "failed"
    assert _article(spark, "HEADLINE: a\nHEADLINE: b\nARTICLE: c")["headline"] == "b"


def _json(spark, cases):
    """The parsed fields of each (reply, kind), in order."""
    rows = [(i, *case) for i, case in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, reply string, kind string").coalesce(1)
    parsed = df.select("i", parse_json_reply(F.col("reply"), F.col("kind")).alias("p"))
    return [row["p"].asDict() for row in sorted(parsed.collect())]


GOOD = '{"rating": "BBB", "outlook": "stable"}'


def test_json_reply_rules(spark):
    metrics = {k: 0.5 for k in ["revenue", "debt_ratio", "current_ratio", "quick_ratio", "roa",
                                "roe", "operating_margin", "ebitda_margin", "net_profit_margin",
                                "asset_turnover"]}
    cases = [
        ('{"rating": "BBB", "outlook": "stable", "rationale": null}', "rating", "ok"),
        ("```json\n" + GOOD + "\n```", "rating", "ok"),
        ("{'rating': 'BBB', 'outlook': 'stable'}", "rating", "malformed"),
        ("Here: " + GOOD, "rating", "malformed"),
        ('{"rating": None, "outlook": "x"}', "rating", "malformed"),
        ('{"rating": "BBB"}', "rating", "incomplete"),
        ('{"rating": "BBB", "outlook": null}', "rating", "incomplete"),
        ("{}", "rating", "incomplete"),
        ('{"rating": "CCC", "outlook": "stable"}', "rating", "rejected"),
        ('{"rating": "bbb", "outlook": "stable"}', "rating", "rejected"),
        (None, "profile", "malformed"),
        (json.dumps(metrics), "metrics", "ok"),
        (json.dumps(metrics | {"roe": 3}), "metrics", "ok"),
        (json.dumps(metrics | {"roe": "0.5"}), "metrics", "incomplete"),
        (json.dumps(metrics | {"roe": True}), "metrics", "incomplete"),
        (json.dumps(metrics | {"roe": 10 ** 400}), "metrics", "incomplete"),
        ('{"industry": "x", "size": "s", "country": NaN}', "profile", "malformed"),
        (GOOD, "letter", "malformed"),
        (GOOD, None, "malformed"),
        # half of a surrogate pair, as in a reply that was cut off
        ('{"rating": "BBB", "outlook": "\\ud83d"}', "rating", "ok"),
        ('{"rating": "BBB", "outlook": "up", "x": ' + "9" * 400 + "}", "rating", "ok"),
        ('{"rating": "BBB", "rating": "A", "outlook": "up"}', "rating", "ok"),
    ]
    found = _json(spark, [case[:2] for case in cases])
    assert [row["status"] for row in found] == [case[2] for case in cases]
    assert (found[1]["rating"], found[1]["outlook"], found[1]["revenue"]) == ("BBB", "stable", None)
    assert (found[12]["roe"], found[12]["rating"]) == (3.0, None)
    assert found[8]["rating"] is None
    assert found[-1]["rating"] == "A"


def test_json_reply_is_one_object(spark):
    replies = [GOOD + " Done.", GOOD + GOOD, f"{GOOD}, {GOOD}", f"[{GOOD}]", GOOD + "]", GOOD + "}", GOOD + ",",
               f"{GOOD}],[{GOOD}", GOOD + '}, {"a": 1', "{}, null", "", "null", "3", GOOD[:-1]]
    found = _json(spark, [(reply, "rating") for reply in replies])
    assert {reply: row["status"] for reply, row in zip(replies, found)} == dict.fromkeys(replies, "malformed")


def test_json_integers(spark):
    profile = {"industry": "x", "size": "small", "country": "y"}
    numbers = [(1999, 1999), (1999.0, 1999), (1999.5, None), ("many", None), (True, None), (None, None),
               (2 ** 63, None), (2 ** 63 - 1, 2 ** 63 - 1), (-2 ** 63, -2 ** 63), (10 ** 400, None)]
    found = _json(spark, [(json.dumps(profile | {"year_founded": given}), "profile") for given, _ in numbers])
    assert [(row["status"], row["year_founded"]) for row in found] == [("ok", want) for _, want in numbers]
