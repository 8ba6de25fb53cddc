"""Combining the source tables: news lists, the company-quarter table and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import floored_interest_coverage
from ..functions.text import normalize
from ..sources.tables import METRIC_VALUE_COLUMNS, table_path
from .history import latest_rating

SOURCE_TABLES = ["companies", "news_articles", "financial_metrics", "credit_ratings"]


def distinct_articles(news: DataFrame) -> DataFrame:
    """One row per ``article_id``; rows equal in it are copies in every selected column.

    Repeats of one article collapse in a map-side hash aggregate before the shuffle.
    """
    return news.distinct()


def _article_lists(news: DataFrame) -> DataFrame:
    """``company_id, _a``: each company's distinct articles in order of ``article_id``."""
    arts = distinct_articles(news.select("article_id", "company_id", "date", "text"))
    return arts.groupBy("company_id").agg(
        F.sort_array(F.collect_list(F.struct("article_id", "date", "text"))).alias("_a"))


def news_by_company(news: DataFrame) -> DataFrame:
    """Each company's distinct articles as aligned lists ordered by ``article_id``.

    ``collect_list`` has a partial step, so a company with many articles is
    combined map-side; the lists themselves hold every article by design.
    """
    return _article_lists(news).select(
        "company_id",
        F.size("_a").cast("bigint").alias("n_articles"),
        F.col("_a.article_id").alias("article_ids"),
        F.col("_a.date").alias("dates"),
        F.col("_a.text").alias("texts"))


def company_documents(news: DataFrame, companies: DataFrame | None = None) -> DataFrame:
    """One cleaned document per company: texts joined by a space, lower-cased,
    white space collapsed and trimmed.  NULL text counts as empty.

    With ``companies`` given, every distinct company gets a row (empty
    document when it has no article) and companies only in the news are left
    out.
    """
    arts = distinct_articles(news.select("article_id", "company_id", "text"))
    grouped = arts.groupBy("company_id").agg(
        F.sort_array(F.collect_list(F.struct("article_id", F.coalesce("text", F.lit("")).alias("t"))))
        .alias("_a"))
    docs = grouped.select("company_id", normalize(F.array_join("_a.t", " ")).alias("document"))
    if companies is None:
        return docs
    ids = companies.select("company_id").dropDuplicates(["company_id"])
    return ids.join(docs, "company_id", "left") \
        .select("company_id", F.coalesce("document", F.lit("")).alias("document"))


def combine_data(companies: DataFrame, news: DataFrame, ratings: DataFrame,
                 metrics: DataFrame) -> DataFrame:
    """One row per company and distinct metrics date, or one row without metrics.

    Carries the profile, the company's aligned news text and date lists, its
    latest rating and that quarter's stored metric values.
    """
    comp = companies.dropDuplicates(["company_id"]).select(
        "company_id", "industry", "size", "country", "region")
    latest = latest_rating(ratings).select("company_id", "rating")
    rows = metrics.dropDuplicates(["company_id", "date"]).select(
        "company_id", "date", *METRIC_VALUE_COLUMNS)
    quarters = comp.join(latest, "company_id", "left").join(rows, "company_id", "left")
    # The lists come last and stream past hashed quarters: a much-covered company's
    # articles are then neither sorted nor copied from join to join.
    out = quarters.hint("shuffle_hash").join(_article_lists(news), "company_id", "left")
    return out.select("company_id", "industry", "size", "country", "region",
                      F.col("_a.text").alias("news_texts"), F.col("_a.date").alias("news_dates"),
                      "rating", "date", *METRIC_VALUE_COLUMNS)


def rating_context(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    """Each profiled company's newest metrics row with its industry and size."""
    cols = ["date", "revenue", "debt_ratio", "roe", "operating_margin"]
    newest = (metrics.groupBy("company_id")
              .agg(F.max_by(F.struct(*cols), F.col("date")).alias("_m"))
              .select("company_id", *[F.col(f"_m.{c}").alias(c) for c in cols]))
    comp = companies.dropDuplicates(["company_id"]).select("company_id", "industry", "size")
    out = newest.join(comp, "company_id", "inner").withColumn(
        "interest_coverage",
        floored_interest_coverage(F.col("operating_margin"), F.col("debt_ratio")))
    return out.select("company_id", "date", "revenue", "debt_ratio", "interest_coverage", "roe",
                      "operating_margin", "industry", "size")


def table_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, stored row count, column count and column names in order."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))


def dataset_summary(spark: SparkSession, base: str, tables: list[str] | None = None) -> DataFrame:
    """Row count, column count and column names of each source table in ``base``."""
    frames = [table_summary(spark.read.parquet(table_path(base, name)), name)
              for name in (tables or SOURCE_TABLES)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
