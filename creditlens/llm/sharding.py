"""Spread documents over shards of even size that keep linked documents together.

Balanced label propagation: documents start in shards dealt by hash.  In each
round, linked documents ask for the shard that holds most of their neighbours,
and a shard lets in as many as its quota has room for.  At last, documents without
links fill the shards up to even sizes, large ones first.

What the rounds gather at the driver are sums per shard and hash bin, whose
number is fixed.  Everything else are joins and aggregates.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import checkpointed

#: Hash bins in which shards let documents in, and in which documents of similar size fill them up.
BINS = 256
#: A group with more than this share of the linked documents is joined by broadcast; there can't be more than 1 / share.
LARGE = 1 / 1000
#: A shard whose linked documents take this part of its quota is full: no more of them ask for it.
FULL = 0.95
#: Rows that are numbered together.
NUMBERED = 20_000


def _per_shard(values: Sequence[float], kind: str = "double") -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")


def _fraction(*columns: Column | str) -> Column:
    """A number from 0 to 1 by hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _votes(rows: DataFrame, group: str, shards: int, n_rows: int) -> DataFrame:
    """Add ``votes``: for each shard, how many rows of the same group it holds (null without a group).

    A fraction by hash breaks ties, the same for all rows of a group.
    """
    count = lambda k: F.count(F.when(F.col("shard") == k, 1)) + _fraction(F.col(group), F.lit(k)) / 2
    counts = (rows.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("__same"))
              .agg(F.count(F.lit(1)).alias("__n"), F.array(*map(count, range(shards))).alias("votes")))
    counts = checkpointed(counts.where("__n > 1"))
    large = F.broadcast(counts.where(F.col("__n") > LARGE * n_rows))
    rest = counts.where(F.col("__n") <= LARGE * n_rows)
    same = F.col(group) == F.col("__same")
    return (rows.join(large, same).unionByName(rows.join(large, same, "left_anti").join(rest, same, "left"))
            .drop("__same", "__n"))


def _round(rows: DataFrame, groups: Sequence[str], shards: int, n_rows: int, quota: float,
           loads: list[float] | None, turn: int = 0) -> tuple[DataFrame, list[float], float]:
    """One round: the rows with their new ``shard`` and whether they are ``linked``, the linked bytes of each, and the bytes that asked to move."""
    none = F.array(*[F.lit(0.0)] * shards)
    votes = none
    for k, group in enumerate(groups):
        rows = _votes(rows, group, shards, n_rows).withColumnRenamed("votes", f"__votes{k}")
        votes = F.zip_with(votes, F.coalesce(F.col(f"__votes{k}"), none), lambda a, b: a + b)
    open_ = _per_shard([load < FULL * quota for load in loads] if loads else [True] * shards, "boolean")
    ranked = F.transform("__votes", lambda v, k: F.struct(v.alias("v"), k.alias("k")))
    best = F.array_max(F.filter(ranked, lambda x: open_[x.k] | (x.k == F.col("shard")))).k
    asked = checkpointed(
        rows.withColumn("__votes", votes)
        .withColumn("__linked", F.array_max("__votes") > 0)
        .withColumn("__wish", F.when(F.col("__linked"), best).otherwise(F.col("shard")))
        .withColumn("__at", F.floor(_fraction(F.coalesce(*groups)) * BINS))
        .drop("__votes", *(f"__votes{k}" for k in range(len(groups)))))
    sums = asked.where("__linked").groupBy("shard", "__wish", "__at").agg(F.sum("size").alias("size")).collect()
    loads, wishes = [0.0] * shards, [[0.0] * BINS for _ in range(shards)]
    for shard, wish, at, size in sums:
        loads[shard] += size if shard == wish else 0
        if shard != wish:
            wishes[wish][at] += size
    limits = []
    for load, bins in zip(loads, wishes, strict=True):
        room, limit = max(0.0, quota - load), 0.0
        for size in bins:
            part = 1.0 if size <= room else room / size
            limit, room = limit + part, room - part * size
            if part < 1:
                break
        limits.append(limit)
    # Who is let in of a bin that fits in part is drawn anew in each round.
    let_in = F.col("__at") + _fraction("__spread", F.lit(turn)) < _per_shard(limits)[F.col("__wish")]
    moved = asked.withColumn("shard", F.when(let_in, F.col("__wish")).otherwise(F.col("shard"))).drop("__wish", "__at")
    held = dict(moved.where("__linked").groupBy("shard").agg(F.sum("size")).collect())
    change = sum(sum(bins) for bins in wishes)
    return moved, [float(held.get(k, 0)) for k in range(shards)], change


def balanced_shards(rows: DataFrame, groups: Sequence[str], shards: int = 16, rounds: int = 12) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps in each shard).

    ``rows`` has ``id``, a positive ``size``, and the columns ``groups``: rows with an equal
    value in one of them are linked; a null links nothing.  The sizes of all
    shards are near equal.  Linked rows share a shard unless its quota forbids it:
    a group larger than a shard fills several.  Rows with equal ids are separate rows.
    Other columns stay; columns named ``shard`` and ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    spread = F.when(F.col("id").isNull(), F.rand(7)).otherwise(_fraction("id", F.lit("spread")))
    start = checkpointed(rows.select(*kept).withColumn("__spread", spread).withColumn(
        "shard", F.floor(_fraction("__spread", F.lit("start")) * shards).cast("int")))
    n_rows, total = start.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not n_rows:
        return start.select(*kept, "shard", F.lit(0).cast("long").alias("slot"))
    quota = total / shards
    moved, loads, change = _round(start, groups, shards, n_rows, quota, None)
    free, linked = moved.where("not __linked"), moved.where("__linked")
    for turn in range(1, rounds):
        if not change:
            break
        before = loads
        linked, loads, change = _round(linked, groups, shards, n_rows, quota, loads, turn)
        if loads == before:  # what still asks for another shard finds no room
            break
    filled = _filled_up(linked.unionByName(free), loads, quota, shards)
    return _numbered(filled, n_rows, shards).select(*kept, "shard", "slot")


def _filled_up(rows: DataFrame, loads: list[float], quota: float, shards: int) -> DataFrame:
    """Give rows without links, and linked ones beyond the quota, to the emptiest shards: bins of large rows first."""
    beyond = _per_shard([max(0.0, 1 - quota / load) if load else 0.0 for load in loads])
    free = ~F.col("__linked") | (_fraction("__spread", F.lit("beyond")) < beyond[F.col("shard")])
    rows = checkpointed(rows.withColumn("__free", free).withColumn(
        "__bin", F.floor(F.log2("size")) * BINS + F.floor(_fraction("__spread", F.lit("bin")) * BINS)))
    held = dict(rows.where("not __free").groupBy("shard").agg(F.sum("size")).collect())
    heap = [(held.get(k, 0), k) for k in range(shards)]
    heapq.heapify(heap)
    bins = rows.where("__free").groupBy("__bin").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    chosen = [0] * (1 + max((b["__bin"] for b in bins), default=0))
    for b in sorted(bins, key=lambda b: (-b["size"], b["__bin"])):
        load, shard = heapq.heappop(heap)
        chosen[b["__bin"]] = shard
        heapq.heappush(heap, (load + b["size"], shard))
    shard = F.when(F.col("__free"), _per_shard(chosen, "int")[F.col("__bin")]).otherwise(F.col("shard"))
    return rows.withColumn("shard", shard.cast("int")).drop("__free", "__bin", "__linked")


def _numbered(rows: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """Number the rows of each shard in parts of bounded size, each from where the parts before it end."""
    parts = 1 + n_rows // (shards * NUMBERED)
    rows = rows.withColumn("__part", F.floor(F.col("__spread") * parts))
    sizes = rows.groupBy("shard", "__part").count()
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__spread", "id", "size")) - 1
    return (rows.withColumn("slot", number).join(starts, ["shard", "__part"])
            .withColumn("slot", F.col("slot") + F.col("__start")).drop("__part", "__start", "__spread"))
