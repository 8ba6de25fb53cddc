"""Taking in source tables: typed imports of CSV exports, and screening of unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scale import on_scale
from ..session import checkpointed
from .tables import load_csv, read_table, table_path

SOURCE_TABLES = ["companies", "news_articles", "financial_metrics", "credit_ratings"]


def _filled(field: T.StructField) -> Column:
    """The value, or NULL where it is missing or an empty text."""
    value = F.col(f"`{field.name}`")
    return F.when(value != "", value) if isinstance(field.dataType, T.StringType) else value


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: type, rows, filled values and distinct filled values."""
    fields = table.schema.fields
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[
        f(_filled(field)).alias(f"{kind}{i}") for i, field in enumerate(fields)
        for kind, f in (("filled", F.count), ("distinct", F.count_distinct))])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"),
                 F.col(f"filled{i}").alias("filled"), F.col(f"distinct{i}").alias("distinct_values"))
        for i, field in enumerate(fields)])))


def import_csv_tables(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Load the source tables from the CSV folders ``exports/<table>``, store them typed, and profile them.

    The tables land in ``target/<table>.parquet``, where the other jobs read them.
    A missing required column or a value that doesn't fit its type is an error.
    """
    profile = None
    for name in SOURCE_TABLES:
        load_csv(spark, f"{exports}/{name}", name).write.parquet(table_path(target, name))
        part = column_profile(spark.read.parquet(table_path(target, name)), name)
        profile = part if profile is None else profile.unionByName(part)
    return profile


def screen_rows(table: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct rows of ``table`` with ``copies``, their number, and ``status``.

    ``unknown company`` lacks a profile in ``companies``, ``unusable rating`` has
    a ``rating`` that is missing or off the scale, and the rest is ``ok``.
    Copies are counted before the shuffle, so one row repeated often is no burden.
    """
    known = companies.select(F.col("company_id").alias("known_id")).distinct()
    usable = on_scale(F.col("rating")) if "rating" in table.columns else F.lit(True)
    status = (F.when(F.col("known_id").isNull(), "unknown company")
              .when(~usable, "unusable rating").otherwise("ok"))
    rows = table.groupBy(*[f"`{c}`" for c in table.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return (rows.join(known, F.col("company_id") == F.col("known_id"), "left")
            .withColumn("status", status).drop("known_id"))


def quarantine_tables(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Split the source tables into usable rows and rows set aside; returns row counts per status.

    ``target/usable`` is a folder of source tables like ``base``.
    ``target/set_aside`` holds the other rows with ``status``; ``copies`` tells how
    often each was stored.  Further copies of a row have the status ``repeat``.
    """
    companies = read_table(spark, base, "companies")
    counts = None
    for name in SOURCE_TABLES:
        rows = checkpointed(screen_rows(read_table(spark, base, name), companies))
        rows.filter("status = 'ok'").drop("copies", "status").write.parquet(table_path(f"{target}/usable", name))
        repeats = rows.filter("copies > 1").withColumns({"copies": F.col("copies") - 1, "status": F.lit("repeat")})
        aside = rows.filter("status <> 'ok'").withColumn("copies", F.lit(1).cast("long")).unionByName(repeats)
        aside.write.parquet(table_path(f"{target}/set_aside", name))
        stored = rows.filter("status = 'ok'").select("status", F.lit(1).alias("copies")) \
            .union(spark.read.parquet(table_path(f"{target}/set_aside", name)).select("status", "copies"))
        part = stored.groupBy("status").agg(F.sum("copies").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "status", "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts
