"""Shards of even size that keep linked rows together, on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from creditlens.llm.sharding import balanced_shards

SCHEMA = "id long, size long, same string, host string, slot_of string"


def placed(spark, rows: list[tuple], groups: list[str], shards: int) -> list:
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(4), groups, shards).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(rows)
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return found


def sizes(found: list, shards: int) -> list[int]:
    total = Counter()
    for row in found:
        total[row["shard"]] += row["size"]
    return [total[k] for k in range(shards)]


def test_groups_stay_together_in_even_shards(spark):
    rows = [(k, 1 + k % 97, f"g{k // 5}" if k < 1500 else None, None, "x") for k in range(4000)]
    found = placed(spark, rows, ["same"], 8)
    held = sizes(found, 8)
    assert max(held) <= 1.01 * min(held)
    shards = defaultdict(set)
    for row in found:
        if row["same"]:
            shards[row["same"]].add(row["shard"])
    assert sum(len(s) > 1 for s in shards.values()) <= 15  # of 300; by chance nearly all would be cut


def test_a_group_beyond_the_quota_fills_several_shards(spark):
    rows = [(k if k % 3 else None, 10, "hot" if k < 2000 else None, None, None) for k in range(4000)]
    found = placed(spark, rows, ["same"], 8)
    held = sizes(found, 8)
    assert max(held) <= 1.15 * min(held)
    hot = Counter(r["shard"] for r in found if r["same"])
    assert sum(n for _, n in hot.most_common(5)) >= 0.9 * 2000


def test_neighbours_in_any_group_count(spark):
    """Documents of one host attract each other, though their texts differ."""
    rows = [(k, 5, f"t{k % 400}", f"h{k % 100}", None) for k in range(800)] + [(k, 5, None, None, None) for k in range(800, 3000)]
    found = placed(spark, rows, ["same", "host"], 4)
    shards = defaultdict(Counter)
    for row in found:
        if row["host"]:
            shards[row["host"]][row["shard"]] += 1
    assert sum(c.most_common(1)[0][1] for c in shards.values()) >= 0.8 * 800  # by chance, less than half


@pytest.mark.parametrize("rows", [[], [(1, 7, "a", None, None)], [(None, 7, None, None, None)] * 3])
def test_small_tables(spark, rows):
    assert len(placed(spark, rows, ["same"], 16)) == len(rows)
