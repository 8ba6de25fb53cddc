"""Notch moves and calibration on small hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from creditlens.functions.scale import shift_notches


def _shift(spark, rating, adj):
    df = spark.createDataFrame([(rating, adj)], "rating string, adj double")
    return df.select(shift_notches(F.col("rating"), F.col("adj")).alias("r")).first()["r"]


def test_shift_examples(spark):
    assert _shift(spark, "A", -0.1) == "A+"
    assert _shift(spark, "A", 0.8) == "A"
    assert _shift(spark, "AAA", -2.5) == "AAA"
    assert _shift(spark, "C", 2.5) == "D"
    assert _shift(spark, "BBB", 30.0) == "D"
    assert _shift(spark, "BBB", 2.0) == "BB+"


def test_off_scale_null_and_nan_pass(spark):
    assert _shift(spark, "bbb+", 2.0) == "bbb+"
    assert _shift(spark, " BBB", 2.0) == " BBB"
    assert _shift(spark, None, 2.0) is None
    assert _shift(spark, "BBB", math.nan) == "BBB"
