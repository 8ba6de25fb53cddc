"""Mix sources to target weights in blocks of equal length.

Blocks are seats, and sources are parties: Sainte-Laguë apportionment gives each
source its whole number of blocks, and each of its shards its part of them.  A
shard's documents stand in a seeded order, one after another; a seeded run of
the shard's blocks is taken, on top of whole passes where the quota exceeds the
shard.

Sources and shards stay distributed tables, so neither has a greatest number.
The divisor that gives the right number of blocks is found by a few aggregates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens.llm.wordhash import count_words
from creditlens.operators.ordering import with_position
from creditlens.session import checkpointed, ship_package

BLOCK_WORDS = 64
#: A source has a shard for every so many words.  The documents of a shard are put in order together.
SHARD_WORDS = 1 << 20
#: Tables of sources or shards with at most so many rows are broadcast; larger ones are joined by key.
BROADCAST_ROWS = 100_000
#: Divisors that one aggregate tries.
TRIED = 32


def sainte_lague(weights: Sequence[float], seats: int, caps: Sequence[int]) -> list[int]:
    """Give ``seats`` to the highest quotients weight / (2 * seats so far + 1), none above its cap.

    Ties go to the earlier party.  If the caps allow fewer seats, all are filled.
    """
    w, cap = np.asarray(weights, float), np.asarray(caps, np.int64)
    if seats >= cap[w > 0].sum():
        return np.where(w > 0, cap, 0).tolist()
    low, high = 0.0, 2 * float(w.max(initial=0)) + 1
    for _ in range(100):  # the smallest divisor that doesn't give too many seats
        middle = (low + high) / 2
        if middle > 0 and np.minimum(cap, np.floor(w / middle + 0.5)).sum() <= seats:
            high = middle
        else:
            low = middle
    got = np.minimum(cap, np.floor(w / high + 0.5)).astype(np.int64)
    open_ = [(-w[i] / (2 * got[i] + 1), i) for i in range(len(w)) if got[i] < cap[i] and w[i] > 0]
    heapq.heapify(open_)
    for _ in range(seats - int(got.sum())):
        _, i = heapq.heappop(open_)
        got[i] += 1
        if got[i] < cap[i]:
            heapq.heappush(open_, (-w[i] / (2 * got[i] + 1), i))
    return got.tolist()


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: their shares of ``total`` by weight.

    No share exceeds ``most`` times its size; the excess is shared again by
    weight.  Each aggregate raises the words per weight until no further source
    is full; their number grows with the logarithm of the sizes, not with the sources.
    """
    room, share, full = F.col("source_size") * F.lit(float(most)), 0.0, -1
    while True:
        is_full = F.lit(share) * F.col("weight") >= room
        found = sources.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, room)).alias("held"),
                            F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if found.full == full or not found.open:
            return sources.withColumn("target", F.when(is_full, room).otherwise(F.lit(share) * F.col("weight")))
        full, share = found.full, (total - (found.held or 0.0)) / found.open


def source_seats(sources: DataFrame, seats: int) -> DataFrame:
    """``sources`` with ``seats``: Sainte-Laguë by ``target``, none above its ``room``, ties by ``__place``.

    Equals :func:`sainte_lague` for any number of sources.
    """
    def given(divisor: float) -> Column:
        return F.least("room", F.floor(F.col("target") / F.lit(divisor) + 0.5))

    whole = sources.agg(F.sum("target").alias("target"), F.sum(F.when(F.col("target") > 0, F.col("room")))).first()
    if seats >= (whole[1] or 0):
        return sources.withColumn("seats", F.when(F.col("target") > 0, F.col("room")).otherwise(0))
    if seats <= 0:
        return sources.withColumn("seats", F.lit(0).cast("long"))
    # Twice the mean target per seat never gives too many seats; look below it for a divisor that gives too many.
    high = 2 * whole.target / seats
    low, tried = 0.0, [high / 2 ** (k / 4) for k in range(1, TRIED + 1)]
    while True:
        sums = sources.agg(*[F.sum(given(d)) for d in tried]).first()
        for divisor, n in zip(tried, sums, strict=True):
            if n > seats:
                low = divisor
                break
            high = divisor
        if low:
            # Done once each source has at most one seat more at the lower divisor.
            if sources.agg(F.max(given(low) - given(high))).first()[0] <= 1 or np.nextafter(low, high) >= high:
                break
            tried = [*(high - (high - low) * k / TRIED for k in range(1, TRIED)), low]
        else:
            tried = [high / 2 ** k for k in range(1, TRIED + 1)]
    missing = seats - sources.agg(F.sum(given(high))).first()[0]
    if not missing:
        return sources.withColumn("seats", given(high))
    next_seat = sources.where(given(low) > given(high)).select(
        "__place", (F.col("target") / (2 * given(high) + 1)).alias("quotient"))
    lucky = with_position(next_seat, F.desc("quotient"), "__place", name="rank").where(F.col("rank") < missing)
    return (sources.join(lucky.select("__place", F.lit(1).alias("extra")), "__place", "left")
            .withColumn("seats", given(high) + F.coalesce("extra", F.lit(0))).drop("extra"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order, null last, get the ``weights`` in turn, and
    together ``share`` times all words; no source is taken more than ``most``
    times.  One row per input row: the id, the source, ``size`` (its blank-separated words; null text:
    0), ``source_size``, ``target`` (of its source) and ``taken``, which counts
    repeats and is at most ``most`` times the size.  A source's taken words
    differ from its target by about a block.  Documents are taken alike
    at every run.  Rows with equal ids are separate documents here; a null id is
    an id like others.
    """
    measured = checkpointed(_measured(docs.select(id_col, source_col, text_col), False, id_col, text_col, source_col))
    return _mixed(measured, measured, weights, share, most, seed).select(
        F.col("__id").alias(id_col), F.col("__source").alias(source_col), "size", "source_size", "target", "taken")


def _measured(docs: DataFrame, keep_text: bool, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The rows with ``__id``, ``__source``, ``__mark`` (a hash of the text) and ``size``."""
    ship_package(docs.sparkSession)
    keyed = docs.withColumns({"__id": F.col(id_col).cast("long"), "__source": F.col(source_col).cast("string"),
                              "__mark": F.xxhash64(text_col)})
    kept = [k for k, name in enumerate(keyed.columns) if keep_text or name != text_col]
    place = keyed.columns.index(text_col)
    schema = StructType([keyed.schema[k] for k in kept]).add("size", "long")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(count_words(batch.column(place)))], schema.names)

    return keyed.mapInArrow(measure, schema)


def _small(table: DataFrame) -> DataFrame:
    """The saved ``table``, to be broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _mixed(docs: DataFrame, sizes: DataFrame, weights: Sequence[float], share: float, most: int,
           seed: int) -> DataFrame:
    """The measured ``docs`` with ``source_size``, ``target`` and ``taken``; ``sizes`` are the same rows, saved."""
    totals = sizes.groupBy(F.col("__source").alias("__name")).agg(F.sum("size").alias("source_size"))
    sources = with_position(totals, F.col("__name").isNull(), "__name", name="__place").withColumns({
        "weight": F.get(F.lit([float(w) for w in weights]), (F.col("__place") % len(weights)).cast("int")),
        "__shards": 1 + F.floor(F.col("source_size") / SHARD_WORDS)})
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = checkpointed(source_targets(sources, total, most))
    known = _small(sources.select("__place", "__name", "source_size", "target", "__shards"))
    # Documents without an id are spread by their texts.
    order = F.when(F.col("__id").isNull(), F.xxhash64(F.lit(seed), "__mark")).otherwise(F.xxhash64(F.lit(seed), "__id"))

    def dealt(table: DataFrame) -> DataFrame:
        return (table.join(known, F.col("__source").eqNullSafe(F.col("__name")))
                .withColumn("__order", order).withColumn("__shard", F.pmod(F.xxhash64("__order"), "__shards")))

    shards = checkpointed(dealt(sizes).groupBy("__place", "__shard").agg(F.sum("size").alias("words")).withColumn(
        "blocks", F.when(F.col("words") > 0, F.greatest(F.lit(1), F.round(F.col("words") / BLOCK_WORDS)))
        .otherwise(0).cast("long")))
    runs = _small(checkpointed(_runs(sources, shards, most, seed)))
    before = Window.partitionBy("__place", "__shard").orderBy("__order", "__id", "size", "__mark").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = (dealt(docs).withColumn("__end", F.sum("size").over(before))
              .withColumn("__begin", F.col("__end") - F.col("size")).join(runs, ["__place", "__shard"]))

    def overlap(low, high):
        return F.greatest(F.lit(0), F.least("__end", high) - F.greatest("__begin", low))

    taken = (F.col("__passes") * F.col("size") + overlap(F.col("__low"), F.col("__high"))
             + overlap(F.lit(0), F.col("__wrapped")))
    return placed.withColumn("taken", taken.cast("long"))


def _runs(sources: DataFrame, shards: DataFrame, most: int, seed: int) -> DataFrame:
    """Per shard: whole passes, and the run of words taken once more (``wrapped`` words from the start again)."""
    room = shards.groupBy("__place").agg((most * F.sum("blocks")).alias("room"), F.count("*").alias("own_shards"))
    sources = checkpointed(sources.select("__place", "target").join(room, "__place"))
    blocks = round((sources.agg(F.sum("target")).first()[0] or 0) / BLOCK_WORDS)
    seated = shards.join(source_seats(sources, blocks).select("__place", "seats", "own_shards"), "__place")

    def share_out(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("__shard")
        return own.assign(quota=sainte_lague(own["words"], int(own["seats"].iloc[0]), most * own["blocks"]))

    # A source of a single shard needs no sharing.  The others are tables of one row per SHARD_WORDS words.
    several = seated.where("own_shards > 1").withColumn("quota", F.col("seats"))
    quotas = seated.where("own_shards = 1").withColumn("quota", F.col("seats")).unionByName(
        several.groupBy("__place").applyInPandas(share_out, several.schema))
    n = F.greatest("blocks", F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "__place", "__shard"), n)
    stop = start + F.col("quota") % n

    def words(block: Column) -> Column:
        return F.floor(block * F.col("words") / n)

    return quotas.select("__place", "__shard", F.floor(F.col("quota") / n).alias("__passes"), words(start).alias("__low"),
                         words(F.least(stop, n)).alias("__high"),
                         words(F.greatest(F.lit(0), stop - n)).alias("__wrapped"))


def with_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
             seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that the mix takes, with all their columns and those of ``mix_sources``.

    Every row has its own ``taken``, also if its id is null or repeated.  Rows of
    which nothing is taken are left out.
    """
    added = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*added)
    sizes = checkpointed(_measured(docs.select(id_col, source_col, text_col), False, id_col, text_col, source_col))
    mixed = _mixed(_measured(docs, True, id_col, text_col, source_col), sizes, weights, share, most, seed)
    return mixed.where("taken > 0").select(*docs.columns, *added)
