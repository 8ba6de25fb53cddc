"""Captured generation replies: parsing, completed articles and run bookkeeping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.replies import JSON_FIELDS, parse_article_reply, parse_json_reply
from ..functions.text import word_count

JSON_KINDS = ["profile", "metrics", "rating"]
DEFAULT_AUTHOR = "Financial Reporter"


def parse_article_replies(replies: DataFrame) -> DataFrame:
    """Article replies parsed into headline, source, author, category, body and status."""
    rows = replies.filter(F.col("kind") == "article")
    return rows.select("request_id", "company_id", parse_article_reply(F.col("reply")).alias("_p")) \
        .select("request_id", "company_id", "_p.*")


def parse_json_replies(replies: DataFrame) -> DataFrame:
    """Profile, metrics and rating replies parsed into typed columns with a status."""
    rows = replies.filter(F.col("kind").isin(*JSON_KINDS))
    parsed = rows.select("request_id", "company_id", "kind",
                         parse_json_reply(F.col("reply"), F.col("kind")).alias("_p"))
    return parsed.select("request_id", "company_id", "kind", "_p.status",
                         *[F.col(f"_p.{name}").alias(name) for name, _ in JSON_FIELDS])


def reply_status(replies: DataFrame) -> DataFrame:
    """``request_id, company_id, kind, status`` of every generation reply."""
    articles = parse_article_replies(replies).select(
        "request_id", "company_id", F.lit("article").alias("kind"), "status")
    jsons = parse_json_replies(replies).select("request_id", "company_id", "kind", "status")
    return articles.unionByName(jsons)


def generation_status_report(replies: DataFrame) -> DataFrame:
    """Replies per kind and parse status, with each status's share of its kind."""
    counts = reply_status(replies).groupBy("kind", "status").agg(F.count(F.lit(1)).alias("replies"))
    # The aggregate holds a handful of rows per kind, so a window per kind is tiny.
    per_kind = F.sum("replies").over(Window.partitionBy("kind"))
    return counts.select("kind", "status", "replies", (F.col("replies") / per_kind).alias("share"))


def pending_generation_requests(companies: DataFrame, replies: DataFrame) -> DataFrame:
    """Company and kind pairs still lacking a successfully parsed reply."""
    ids = companies.select("company_id").dropDuplicates(["company_id"])
    pairs = ids.select("company_id", F.explode(F.array(*[F.lit(k) for k in JSON_KINDS])).alias("kind"))
    done = (parse_json_replies(replies).groupBy("company_id", "kind")
            .agg(F.count(F.lit(1)).alias("previous_requests"),
                 F.max((F.col("status") == "ok").cast("int")).alias("_ok")))
    return (pairs.join(done, ["company_id", "kind"], "left")
            .filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("company_id", "kind",
                    F.coalesce("previous_requests", F.lit(0).cast("bigint")).alias("previous_requests")))


def completion_columns(run_date: dt.date = dt.date(2026, 9, 30),
                       default_source: str = "Newswire",
                       default_category: str = "Corporate News") -> dict:
    """Expressions completing a parsed article row: defaults, date, id, URL, word count.

    Defaults are applied before the URL is built.  The URL is
    ``https://www.<source, lower-case, spaces removed>.com/news/<yyyy/MM/dd>/<headline,
    lower-case, spaces to hyphens>`` with punctuation kept.
    """
    source = F.coalesce("source", F.lit(default_source))
    date = F.lit(run_date).cast("date")
    url = F.concat(F.lit("https://www."), F.replace(F.lower(source), F.lit(" "), F.lit("")),
                   F.lit(".com/news/"), F.date_format(date, "yyyy/MM/dd"), F.lit("/"),
                   F.replace(F.lower("headline"), F.lit(" "), F.lit("-")))
    return {
        "article_id": F.format_string("ART%012d", F.col("request_id")),
        "date": date,
        "source": source,
        "author": F.coalesce("author", F.lit(DEFAULT_AUTHOR)),
        "category": F.coalesce("category", F.lit(default_category)),
        "url": url,
        "word_count": word_count(F.col("text")),
    }


COMPLETED_COLUMNS = ["request_id", "article_id", "company_id", "date", "headline", "text",
                     "source", "author", "category", "url", "word_count"]


def complete_articles(parsed: DataFrame, run_date: dt.date = dt.date(2026, 9, 30),
                      default_source: str = "Newswire",
                      default_category: str = "Corporate News") -> DataFrame:
    """Successfully parsed article replies completed by :func:`completion_columns`."""
    ok = parsed.filter(F.col("status") == "ok")
    return ok.withColumns(completion_columns(run_date, default_source, default_category)) \
        .select(*COMPLETED_COLUMNS)
