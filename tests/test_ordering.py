"""Positions in sorted tables, and the category codes built on them."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditlens.operators.categories import encode_categories
from creditlens.operators.ordering import with_position


def test_positions_follow_the_order_across_partitions(spark):
    rows = spark.range(5000).select(((F.col("id") * 7919) % 5003).alias("n")).repartition(7)
    placed = with_position(rows, F.desc("n")).orderBy("position").collect()
    assert [r["position"] for r in placed] == list(range(5000))
    assert [r["n"] for r in placed] == sorted((r["n"] for r in placed), reverse=True)
    assert with_position(rows.limit(0), "n").collect() == []


def test_codes_equal_sorted_positions(spark):
    # Made-up values: nulls, blanks, case and letters beyond the basic plane.
    values = ["b", "B", None, "", " b", "é", "\U0001d538", "￿", "UNKNOWN", "b"]
    rows = [(f"C{k}" if k else None, v, values[-k], None, "x") for k, v in enumerate(values)]
    companies = spark.createDataFrame(rows, "company_id string, industry string, size string, country string, "
                                            "region string")
    found = {r["company_id"]: tuple(r)[1:] for r in encode_categories(companies.union(companies)).collect()}
    columns = [[("UNKNOWN" if r[c] is None else r[c]) for r in rows] for c in range(1, 5)]
    codes = [{v: k for k, v in enumerate(sorted(set(c)))} for c in columns]
    assert found == {r[0]: tuple(codes[c][columns[c][k]] for c in range(4)) for k, r in enumerate(rows)}


def test_a_million_distinct_values(spark):
    companies = spark.range(1_000_000).select(
        F.format_string("C%07d", "id").alias("company_id"), F.format_string("%07d", "id").alias("industry"),
        F.lit("s").alias("size"), F.lit(None).cast("string").alias("country"), F.lit("r").alias("region"))
    wrong = encode_categories(companies).where(
        (F.substring("company_id", 2, 7).cast("int") != F.col("industry_code")) | (F.col("country_code") != 0))
    assert wrong.count() == 0
