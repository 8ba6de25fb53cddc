"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the least node of its component: columns ``node`` and ``component``.

    ``links`` has two columns of the same ordered type.  Every round points all
    neighbours of a node at the least node among them, first those above the node
    and then those below, until nothing changes; rounds grow with the logarithm
    of the component size.  A hub's neighbours stay separate rows, so that the
    join can split them.  Nodes without links do not appear.
    """
    a, b = links.columns
    pairs = checkpointed(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(least, "u").select(F.col("v").alias("w"), "m", "u")
        pairs = checkpointed(below.select(F.col("w").alias("u"), F.col("m").alias("v"))
                             .union(below.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
