"""The reply parsers against plain-Python versions of their rules, on random
made-up replies built from tags, odd spacing and bad values."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.functions.replies import TOPICS, parse_article_reply, parse_topic_reply

WS = " \t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0 "


def _strip(s: str) -> str:
    return s.strip(WS + "\n")


def topic_rules(reply):
    """The topic-reply rules written out line by line in plain Python."""
    if reply is None:
        return ("others", 0.0, None, None)
    vals = {"PRIMARY:": [], "CONFIDENCE:": [], "SECONDARY:": [], "KEYWORDS:": []}
    for line in reply.split("\n"):
        line = _strip(line)
        for tag in vals:
            if line.startswith(tag):
                v = _strip(line[len(tag):])
                if tag == "SECONDARY:" and v.lower() == "none":
                    continue
                vals[tag].append(v)

    def topic_ok(v):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and 1 <= int(v) <= 14

    bad = (any(not topic_ok(v) for v in vals["PRIMARY:"] + vals["SECONDARY:"])
           or any(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) is None for v in vals["CONFIDENCE:"]))
    if bad:
        return ("others", 0.5, None, [])
    if not vals["PRIMARY:"]:
        return ("others", 0.0, None, None)
    conf = float(vals["CONFIDENCE:"][-1]) if vals["CONFIDENCE:"] else 0.0
    sec = [TOPICS[int(vals["SECONDARY:"][-1]) - 1]] if vals["SECONDARY:"] else None
    kw = [_strip(k) for k in vals["KEYWORDS:"][-1].split(",")] if vals["KEYWORDS:"] else []
    return (TOPICS[int(vals["PRIMARY:"][-1]) - 1], conf, sec, kw)


ARTICLE_TAGS = ["HEADLINE:", "SOURCE:", "AUTHOR:", "CATEGORY:", "ARTICLE:"]


def article_rules(reply):
    """The article-reply rules written out in plain Python."""
    if reply is None:
        return (None, None, None, None, None, "failed")
    lines = reply.split("\n")
    last = {}
    for i, line in enumerate(lines):
        for tag in ARTICLE_TAGS:
            if line.startswith(tag):
                last[tag] = i
    value = {t: _strip(lines[i][len(t):]) for t, i in last.items()}
    body = None
    if "ARTICLE:" in last:
        a = last["ARTICLE:"]
        end = next((j for j in range(a + 1, len(lines))
                    if any(lines[j].startswith(t) for t in ARTICLE_TAGS)), len(lines))
        body = _strip("\n".join([value["ARTICLE:"]] + lines[a + 1:end]))
    headline = value.get("HEADLINE:")
    if not headline or not body:
        return (None, None, None, None, None, "failed")
    opt = [value.get(t) or None for t in ("SOURCE:", "AUTHOR:", "CATEGORY:")]
    return (headline, *opt, body, "ok")


pad = st.text(alphabet=" \t\r\xa0", max_size=2)
number = st.one_of(st.integers(-3, 17).map(str), st.sampled_from(["+3", "03", "2.5", "x", "", "1_0"]))
decimal = st.one_of(st.sampled_from(["0.8", "1", "-0.5", "1.", ".5", "high", "9.99"]))
word = st.text(alphabet="abc XY,", max_size=6)


def _topic_line():
    return st.one_of(
        st.builds(lambda p, v, q: f"{p}PRIMARY:{q}{v}", pad, number, pad),
        st.builds(lambda p, v: f"{p}CONFIDENCE: {v}", pad, decimal),
        st.builds(lambda v: f"SECONDARY: {v}", st.one_of(number, st.sampled_from(["none", "None", "NONE"]))),
        st.builds(lambda v: f"KEYWORDS:{v}", word),
        st.sampled_from(["primary: 3", "Sure, here it is.", "", "Primary: 2"]))


topic_replies = st.one_of(st.none(), st.lists(_topic_line(), max_size=6).map("\n".join))


def _article_line():
    return st.one_of(
        st.builds(lambda t, v: f"{t}{v}", st.sampled_from(ARTICLE_TAGS), word),
        st.builds(lambda t, v: f" {t}{v}", st.sampled_from(ARTICLE_TAGS), word),
        word, st.just(""))


article_replies = st.one_of(st.none(), st.lists(_article_line(), max_size=7).map("\n".join))


@settings(max_examples=40, deadline=None)
@given(st.lists(topic_replies, min_size=1, max_size=80))
def test_topic_parser_matches_rules(spark, replies):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_topic_reply(F.col("reply")).alias("p")).collect()}
    for i, reply in enumerate(replies):
        p = got[i]
        assert (p["primary_topic"], p["confidence"], p["secondary_topics"], p["keywords"]) \
            == topic_rules(reply), reply


@settings(max_examples=40, deadline=None)
@given(st.lists(article_replies, min_size=1, max_size=80))
def test_article_parser_matches_rules(spark, replies):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_article_reply(F.col("reply")).alias("p")).collect()}
    for i, reply in enumerate(replies):
        p = got[i]
        assert (p["headline"], p["source"], p["author"], p["category"], p["text"], p["status"]) \
            == article_rules(reply), reply
