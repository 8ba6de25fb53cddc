"""Gradient-boosted trees for many classes at once.

Each round grows one tree whose leaves hold a value for every class, so a level of
the tree takes one pass over the histograms instead of one per class.  Splits
are sought in a few random projections of the class gradients.

Training rows are dealt to shards of bounded size.  Each shard grows its trees in
a task of its own, and the class scores of all shards are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

#: Training rows of a shard, about.
SHARD_ROWS = 20_000
BINS, PROJECTIONS, NODES_AT_ONCE = 16, 4, 64
#: Added to the curvature of a leaf, which keeps small leaves from large values; and the least that a leaf needs.
SHRINKAGE, LEAST = 1.0, 1.0
TREE_SCHEMA = ("shard int, place int, feature array<int>, threshold array<double>, below array<int>, above array<int>, "
               "value array<array<double>>, gain array<double>")


@dataclass
class Tree:
    """Nodes by number from 0; a leaf is its own successor.  ``gain`` is what each node's split was worth."""
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    below: list[int] = field(default_factory=list)
    above: list[int] = field(default_factory=list)
    value: list[list[float]] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add(self, value: np.ndarray) -> int:
        node = len(self.feature)
        for column, x in zip((self.feature, self.threshold, self.below, self.above, self.value, self.gain),
                             (0, 0.0, node, node, value.tolist(), 0.0), strict=True):
            column.append(x)
        return node

    def scores(self, x: np.ndarray) -> np.ndarray:
        feature, threshold, below, above = map(np.array, (self.feature, self.threshold, self.below, self.above))
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while True:
            following = np.where(x[rows, feature[at]] <= threshold[at], below[at], above[at])
            if (following == at).all():
                return np.array(self.value)[at]
            at = following


def _binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's bin and the upper edges of the bins, which lie between the feature's own values."""
    bins, edges = np.zeros(x.shape, np.int64), np.full((x.shape[1], BINS), np.inf)
    for k, column in enumerate(x.T):
        values = np.unique(column)
        cuts = (values[1:] + values[:-1]) / 2
        if len(cuts) >= BINS:
            cuts = cuts[np.linspace(0, len(cuts) - 1, BINS - 1).astype(int)]
        edges[k, :len(cuts)] = cuts
        bins[:, k] = np.searchsorted(cuts, column)
    return bins, edges


def _splits(bins: np.ndarray, node: np.ndarray, n_nodes: int, slopes: np.ndarray, bend: np.ndarray) -> tuple[np.ndarray, ...]:
    """Best gain of each node, and the feature and bin after which to split for it."""
    n, wide = bins.shape
    cell = ((node[:, None] * wide + np.arange(wide)) * BINS + bins).ravel()
    total = lambda w: np.bincount(cell, np.repeat(w, wide), n_nodes * wide * BINS).reshape(n_nodes, wide, BINS).cumsum(2)
    left = total(bend)
    all_ = left[:, :, -1:]
    gain = np.zeros(left.shape)
    for slope in slopes.T:
        low = total(slope)
        high = low[:, :, -1:]
        gain += (low ** 2 / (left + SHRINKAGE) + (high - low) ** 2 / (all_ - left + SHRINKAGE) - high ** 2 / (all_ + SHRINKAGE))
    gain[(left < LEAST) | (all_ - left < LEAST)] = 0
    flat = gain.reshape(n_nodes, -1)
    best = flat.argmax(1)
    return flat[np.arange(n_nodes), best], best // BINS, best % BINS


def grow_trees(x: np.ndarray, labels: np.ndarray, n_classes: int, params: dict) -> list[Tree]:
    """Boost trees on rows ``x`` with ``labels`` from 0; the first tree is a leaf with the classes' shares."""
    rng = np.random.default_rng(int(params["seed"]))
    bins, edges = _binned(x)
    truth = np.eye(n_classes)[labels]
    first = Tree()
    first.add(np.log((truth.sum(0) + 0.5) / (len(x) + 0.5 * n_classes)))
    trees, scores = [first], np.repeat(np.array(first.value), len(x), 0)
    for _ in range(int(params["num_rounds"])):
        odds = np.exp(scores - scores.max(1, keepdims=True))
        odds /= odds.sum(1, keepdims=True)
        slope, bend = truth - odds, odds * (1 - odds)
        rows = np.sort(rng.permutation(len(x))[:max(1, round(len(x) * params["row_share"]))])
        columns = np.sort(rng.permutation(x.shape[1])[:max(1, round(x.shape[1] * params["column_share"]))])
        weight = bend.sum(1)
        seen = slope @ rng.normal(size=(n_classes, PROJECTIONS)) / PROJECTIONS ** 0.5

        def leaf(part: np.ndarray) -> np.ndarray:
            return params["learning_rate"] * slope[part].sum(0) / (bend[part].sum(0) + SHRINKAGE)

        tree = Tree()
        open_ = [(tree.add(leaf(rows)), rows)]
        for _ in range(int(params["max_depth"])):
            grown = []
            for k in range(0, len(open_), NODES_AT_ONCE):
                some = open_[k:k + NODES_AT_ONCE]
                every = np.concatenate([part for _, part in some])
                node = np.repeat(np.arange(len(some)), [len(part) for _, part in some])
                for (at, part), gain, column, cut in zip(
                        some, *_splits(bins[every[:, None], columns], node, len(some), seen[every], weight[every]), strict=True):
                    if gain <= 1e-9:
                        continue
                    feature = int(columns[column])
                    low = bins[part, feature] <= cut
                    children = [(tree.add(leaf(p)), p) for p in (part[low], part[~low])]
                    tree.feature[at], tree.threshold[at], tree.gain[at] = feature, float(edges[feature, cut]), float(gain)
                    tree.below[at], tree.above[at] = children[0][0], children[1][0]
                    grown += [c for c in children if weight[c[1]].sum() >= 2 * LEAST]
            open_ = grown
            if not open_:
                break
        trees.append(tree)
        scores += tree.scores(x)
    return trees


def shard_count(rows: int) -> int:
    """Shards, and so tasks, that training on so many rows takes."""
    return 1 + rows // SHARD_ROWS


class BoostedTrees:
    """Trees of all shards; ``transform`` adds the class scores and the ``prediction``, as Spark's own models do."""

    def __init__(self, shards: list[list[Tree]], n_features: int):
        self.shards, self.n_features = shards, n_features

    @classmethod
    def fit(cls, rows: DataFrame, n_classes: int, params: dict) -> BoostedTrees:
        """Train on ``company_id``, ``selected`` (the features) and ``label_index``.

        Needs ``num_rounds``, ``learning_rate``, ``max_depth``, ``row_share``, ``column_share`` and ``seed``.
        """
        ship_package(rows.sparkSession)
        shards = shard_count(rows.count())
        dealt = (rows.select("company_id", vector_to_array("selected").alias("x"), "label_index")
                 .repartition(shards, "company_id").sortWithinPartitions("company_id"))

        def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part = pd.concat(list(batches) or [pd.DataFrame({"x": [], "label_index": []})])
            if len(part):
                trees = grow_trees(np.stack(part["x"]), part["label_index"].to_numpy(int), n_classes, params)
                from pyspark import TaskContext
                yield pd.DataFrame([{"shard": TaskContext.get().partitionId(), "place": k, **vars(t)} for k, t in enumerate(trees)])

        width = len(rows.select(vector_to_array("selected")).first()[0])
        return cls.from_rows(dealt.mapInPandas(grow, TREE_SCHEMA).collect(), width)

    @classmethod
    def from_rows(cls, rows: list, n_features: int) -> BoostedTrees:
        shards: dict[int, list[Tree]] = {}
        for row in sorted(rows, key=lambda r: (r["shard"], r["place"])):
            shards.setdefault(row["shard"], []).append(Tree(*row[2:]))
        return cls(list(shards.values()), n_features)

    def transform(self, rows: DataFrame) -> DataFrame:
        ship_package(rows.sparkSession)
        shards = self.shards

        @F.pandas_udf("array<double>")
        def score(features: pd.Series) -> pd.Series:
            x = np.stack(features)
            return pd.Series(list(sum(t.scores(x) for trees in shards for t in trees) / len(shards)))

        scored = rows.withColumn("rawPrediction", score(vector_to_array("selected")))
        return scored.withColumn("prediction", (F.array_position("rawPrediction", F.array_max("rawPrediction")) - 1).cast("double"))

    def importances(self) -> list[float]:
        """What each feature's splits were worth, summing to 1."""
        found = np.zeros(self.n_features)
        for tree in (t for trees in self.shards for t in trees):
            np.add.at(found, tree.feature, tree.gain)
        return (found / (found.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        rows = [(s, k, *vars(t).values()) for s, trees in enumerate(self.shards) for k, t in enumerate(trees)]
        spark.createDataFrame(rows, TREE_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, path: str, n_features: int) -> BoostedTrees:
        return cls.from_rows(SparkSession.getActiveSession().read.parquet(path).collect(), n_features)
