"""Seeded, exact-size train / validation / test splits by key.

Each key is ranked by ``md5("<seed>|<key>")`` (then the key).  The global
rank is computed without a single-partition window: keys are bucketed by the
first hex digits of their hash, bucket sizes (a bounded table of at most
``16**prefix`` rows) give each bucket's offset, and a window per bucket
numbers the keys inside it.  The same seed and keys give the same split
whatever the row order or partitioning.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HASH_PREFIX = 3  # 4,096 buckets


def split_sizes(n: int, train: float = 0.8, validation: float = 0.1) -> tuple[int, int]:
    """Cut points ``int(n*train)`` and ``int(n*(train+validation))``."""
    return int(n * train), int(n * (train + validation))


def seeded_rank(keys: DataFrame, key: str, seed: int = 42,
                prefix: int = HASH_PREFIX) -> tuple[DataFrame, int]:
    """Rank distinct ``key`` values 0..n-1 by seeded hash; returns (ranked, n)."""
    spark: SparkSession = keys.sparkSession
    hashed = keys.select(key).dropDuplicates([key]).withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}|"), F.col(key))))
    hashed = hashed.withColumn("_bucket", F.substring("_h", 1, prefix))
    sizes = sorted((r["_bucket"], r["n"]) for r in
                   hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(s for _, s in sizes)
    starts = [0] + list(accumulate(s for _, s in sizes))[:-1]
    offsets = spark.createDataFrame([(b, o) for (b, _), o in zip(sizes, starts)],
                                    "_bucket string, _offset long")
    w = Window.partitionBy("_bucket").orderBy("_h", key)
    ranked = (hashed.join(F.broadcast(offsets), "_bucket")
              .withColumn("_rank", F.col("_offset") + F.row_number().over(w) - 1)
              .select(key, "_rank"))
    return ranked, n


def assign_splits(keys: DataFrame, key: str, seed: int = 42, train: float = 0.8,
                  validation: float = 0.1) -> DataFrame:
    """``key, split`` with exactly ``int(n*train)`` train and
    ``int(n*(train+validation)) - int(n*train)`` validation keys; the rest test."""
    ranked, n = seeded_rank(keys, key, seed)
    cut1, cut2 = split_sizes(n, train, validation)
    split = (F.when(F.col("_rank") < cut1, F.lit("train"))
             .when(F.col("_rank") < cut2, F.lit("validation"))
             .otherwise(F.lit("test")))
    return ranked.select(key, split.alias("split"))
