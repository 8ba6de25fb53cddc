"""Positions in a sorted table, without a window or a collect over its rows.

The rows are range-partitioned and sorted within their partitions.  Only the
number of rows of each partition goes through Spark's driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def with_position(rows: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """``rows`` with their 0-based place in ``order``, saved to the checkpoint folder.

    Rows that are equal in ``order`` share a partition and get their places in no
    fixed order, so order by something unique.
    """
    placed = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn(name, F.monotonically_increasing_id()))
    partition = F.shiftright(name, 33)  # the partition's number; the lower bits count its rows
    counts = {r["p"]: r["count"] for r in placed.groupBy(partition.alias("p")).count().collect()}
    before = [0, *accumulate(counts.get(p, 0) for p in range(max(counts, default=0)))]
    return placed.withColumn(name, F.get(F.lit(before), partition.cast("int"))
                             + F.col(name).bitwiseAND(F.lit((1 << 33) - 1)))
