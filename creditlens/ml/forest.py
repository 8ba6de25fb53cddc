"""A random forest for many classes whose cost follows the rows, not the number of nodes.

Training rows are packed as one byte per feature.  Nodes with many rows are split
by histograms that all partitions add to.  A node with few rows goes to one task, which
grows all that is below it.  Whether a row counts for a tree, and how often, follows from
its company and the seed alone, so the same rows give the same forest on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, exp, factorial, sqrt

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

#: Values of a feature are told apart by bin; the bins' edges come from so many rows at most.
BINS, EDGE_ROWS = 32, 10_000
#: Rows of a node, about, that one task grows further; whole trees that a task grows from one copy of few rows.
TASK_ROWS, TASK_TREES = 50_000, 10
NODES_AT_ONCE = 64
#: Tasks in which the trees of a forest vote.
VOTE_TASKS = 16
BLOCK_SCHEMA = "block long, n int, bins binary, labels binary, ids binary"
TREE_SCHEMA = "tree int, node int, nodes binary"
#: Chances that a row is drawn at most 0, 1, 2... times when as many rows are drawn as there are.
DRAWS = np.cumsum([exp(-1) / factorial(k) for k in range(12)])


def node_type(n_classes: int) -> np.dtype:
    """A node: rows whose ``feature`` has a bin above ``cut`` go to ``below`` + 1, others to ``below``; a leaf stays at itself."""
    return np.dtype([("feature", "i4"), ("cut", "u1"), ("below", "i4"), ("gain", "f4"), ("share", "f4", (n_classes,))])


def draws(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row counts for a tree."""
    x = ids ^ np.random.default_rng([seed, tree]).integers(0, 2 ** 64, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWS, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, "right")


def histograms(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, node: np.ndarray, columns: np.ndarray,
               n_classes: int) -> np.ndarray:
    """Weight by node, its drawn ``columns``, bin and class."""
    nodes, drawn = columns.shape
    cell = ((node[:, None] * drawn + np.arange(drawn)) * BINS + np.take_along_axis(bins, columns[node], 1)) * n_classes + labels[:, None]
    return np.bincount(cell.ravel(), np.repeat(weights, drawn), nodes * drawn * BINS * n_classes).reshape(nodes, drawn, BINS, n_classes)


def best_splits(found: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By node: how much the best split lowers the Gini impurity of its rows, its place among the columns and its bin."""
    low = found.cumsum(2)
    every = low[:, :, -1]
    n_low, n = low.sum(3), every.sum(2)[:, :, None]
    n_high = n - n_low
    squares, all_squares = np.einsum("abcd,abcd->abc", low, low), np.einsum("abd,abd->ab", every, every)[:, :, None]
    high_squares = all_squares - 2 * np.einsum("abcd,abd->abc", low, every) + squares
    gain = squares / np.maximum(n_low, 1) + high_squares / np.maximum(n_high, 1) - all_squares / np.maximum(n, 1)
    gain[(n_low < least) | (n_high < least)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(1)
    return flat[np.arange(len(flat)), best], best // BINS, best % BINS


def n_drawn(n_features: int) -> int:
    """Features that each node may choose from."""
    return ceil(sqrt(n_features))


def grow_tree(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_classes: int, depth: int, least: int,
              rng: np.random.Generator) -> np.ndarray:
    """Nodes of the tree over these rows, level by level from its root at 0."""
    kept = weights > 0
    bins, labels, weights = bins[kept], labels[kept], weights[kept]
    node, size, start, levels = np.zeros(len(bins), np.int64), 1, 0, []
    while size:
        level = np.zeros(size, node_type(n_classes))
        counts = np.bincount(node * n_classes + labels, weights, size * n_classes).reshape(size, n_classes)
        total = counts.sum(1)
        level["share"] = counts / np.maximum(total, 1)[:, None]
        level["cut"], level["below"] = BINS, start + np.arange(size)
        levels.append(level)
        start += size
        mixed = (total >= 2 * least) & (counts.max(1) < total) & (len(levels) <= depth)
        inside = mixed[node]
        bins, labels, weights, node = bins[inside], labels[inside], weights[inside], node[inside]
        order = np.argsort(node, kind="stable")
        bins, labels, weights, node = bins[order], labels[order], weights[order], node[order]
        open_, place = np.flatnonzero(mixed), np.cumsum(mixed) - 1
        columns = rng.random((len(open_), bins.shape[1])).argsort(1)[:, :n_drawn(bins.shape[1])]
        at, gains = place[node], np.zeros(size)
        for k in range(0, len(open_), NODES_AT_ONCE):
            a, b = np.searchsorted(at, (k, k + NODES_AT_ONCE))
            some = slice(k, k + NODES_AT_ONCE)
            gain, column, cut = best_splits(histograms(bins[a:b], labels[a:b], weights[a:b], at[a:b] - k, columns[some], n_classes), least)
            gains[open_[some]], level["cut"][open_[some]] = gain, cut
            level["feature"][open_[some]] = columns[some][np.arange(len(column)), column]
        split = gains > 1e-9
        level["gain"], level["cut"][~split] = gains * split, BINS
        level["below"][split] = start + 2 * np.arange(split.sum())
        inside = split[node]
        bins, labels, weights, node = bins[inside], labels[inside], weights[inside], node[inside]
        node = level["below"][node] - start + (bins[np.arange(len(bins)), level["feature"][node]] > level["cut"][node])
        size = 2 * int(split.sum())
    return np.concatenate(levels)


def leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The node where each row ends."""
    feature, cut, below = (np.ascontiguousarray(nodes[c]) for c in ("feature", "cut", "below"))
    at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while True:
        following = below[at] + (bins[rows, feature[at]] > cut[at])
        if (following == at).all():
            return at
        at = following


def _unpacked(row: object) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row.bins, np.uint8).reshape(row.n, -1), np.frombuffer(row.labels, np.int16), np.frombuffer(row.ids, np.uint64)


def find_edges(rows: DataFrame) -> np.ndarray:
    """Upper edges of each feature's bins: between its values, or between parts with equally many rows if it has many."""
    some = rows.select(F.xxhash64("company_id").alias("id"), vector_to_array("selected").alias("x")).orderBy("id", "x").limit(EDGE_ROWS)
    x = np.array([r["x"] for r in some.collect()])
    edges = np.full((x.shape[1], BINS - 1), np.inf)
    for k, column in enumerate(np.sort(x, 0).T):
        values = np.unique(column)
        if len(values) > BINS:
            cuts = np.unique(column[np.linspace(0, len(column) - 1, BINS + 1).astype(int)[1:-1]])
        else:
            cuts = (values[1:] + values[:-1]) / 2
        edges[k, :len(cuts)] = cuts
    return edges


def to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], 1).astype(np.uint8)


def pack(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """``company_id, selected, label_index`` as blocks of rows with a byte per feature; a missing label becomes -1."""
    ship_package(rows.sparkSession)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        for k, part in enumerate(batches):
            if len(part):
                yield pd.DataFrame([{"block": TaskContext.get().partitionId() << 32 | k, "n": len(part),
                                     "bins": to_bins(np.stack(part["x"]), edges).tobytes(),
                                     "labels": part["label"].to_numpy(np.int16).tobytes(), "ids": part["id"].to_numpy(np.int64).tobytes()}])

    return rows.select(F.xxhash64("company_id").alias("id"), vector_to_array("selected").alias("x"),
                       F.coalesce("label_index", F.lit(-1.0)).cast("int").alias("label")).mapInPandas(packed, BLOCK_SCHEMA)


@dataclass
class Growth:
    """How to grow a forest: the drawn columns of a node follow from the seed, its tree and its number."""
    n_classes: int
    n_features: int
    trees: int
    depth: int
    least: int
    seed: int

    def rng(self, tree: int, node: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, tree, node])

    def columns(self, tree: int, node: int) -> np.ndarray:
        return self.rng(tree, node).permutation(self.n_features)[:n_drawn(self.n_features)]


def _split_large(blocks: DataFrame, how: Growth, tops: list[np.ndarray], large: set[tuple[int, int]]) -> list:
    """The best split of each of the ``large`` nodes, from histograms that every partition adds to."""
    shape = (1, n_drawn(how.n_features), BINS, how.n_classes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for row in (r for batch in batches for r in batch.itertuples()):
            bins, labels, ids = _unpacked(row)
            for tree in {t for t, _ in large}:
                weights, at = draws(ids, how.seed, tree), leaves(tops[tree], bins)
                for node in (n for t, n in large if t == tree):
                    rows = np.flatnonzero((at == node) & (weights > 0))
                    part = histograms(bins[rows], labels[rows], weights[rows], np.zeros(len(rows), np.int64),
                                      how.columns(tree, node)[None], how.n_classes)
                    found[tree, node] = found.get((tree, node), 0) + part
        for (tree, node), part in found.items():
            yield pd.DataFrame([{"tree": tree, "node": node, "nodes": part.astype(np.int32).tobytes()}])

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree, node = int(parts["tree"][0]), int(parts["node"][0])
        every = sum(np.frombuffer(p, np.int32).astype(float) for p in parts["nodes"]).reshape(shape)
        (gain,), (column,), (cut,) = best_splits(every, how.least)
        low = every[0, column, :cut + 1].sum(0)
        return pd.DataFrame([{"tree": tree, "node": node, "gain": gain, "feature": how.columns(tree, node)[column], "cut": cut,
                              "low": low, "high": every[0, column].sum(0) - low}])

    return (blocks.mapInPandas(count, TREE_SCHEMA).groupBy("tree", "node")
            .applyInPandas(choose, "tree int, node int, gain double, feature int, cut int, low array<double>, high array<double>").collect())


def _grow_tops(blocks: DataFrame, how: Growth) -> tuple[list[np.ndarray], set[tuple[int, int]]]:
    """The upper nodes of each tree, and which of them are left to grow by a task each."""
    root = np.zeros(1, node_type(how.n_classes))
    root["cut"] = BINS
    tops, small = [root.copy() for _ in range(how.trees)], set()
    large = {(tree, 0) for tree in range(how.trees)}
    for level in range(how.depth):
        if not large:
            break
        following = set()
        for row in _split_large(blocks, how, tops, large):
            tree, node = row["tree"], row["node"]
            if row["gain"] <= 1e-9:
                counts = np.add(row["low"], row["high"])
                tops[tree][node]["share"] = counts / counts.sum()
                continue
            top = np.concatenate([tops[tree], np.repeat(root, 2)])
            below = len(top) - 2
            for child, counts in ((below, np.array(row["low"])), (below + 1, np.array(row["high"]))):
                top[child]["below"] = child
                if counts.sum() < 2 * how.least or counts.max() == counts.sum() or level + 1 == how.depth:
                    top[child]["share"] = counts / counts.sum()
                else:
                    (following if counts.sum() > TASK_ROWS else small).add((tree, child))
            for name, value in (("feature", row["feature"]), ("cut", row["cut"]), ("below", below), ("gain", row["gain"])):
                top[node][name] = value
            tops[tree] = top
        large = following
    return tops, small


def _depth_of(nodes: np.ndarray, node: int) -> int:
    above = {int(b) + side: k for k, b in enumerate(nodes["below"]) if b != k for side in (0, 1)}
    depth = 0
    while node:
        node, depth = above[node], depth + 1
    return depth


def grow(blocks: DataFrame, n_rows: int, how: Growth) -> tuple[list[np.ndarray], DataFrame]:
    """The upper nodes of each tree, and a table with what grows from them: ``tree``, ``node`` and the ``nodes`` from there.

    With few rows there are no upper nodes, and the table has whole trees.
    """
    if n_rows > TASK_ROWS:
        tops, small = _grow_tops(blocks, how)
        parts = sorted(small)
        depths = {(tree, node): how.depth - _depth_of(tops[tree], node) for tree, node in parts}
        units = [(tree, node, [tree]) for tree, node in parts]
    else:
        tops, depths = [], {(tree, 0): how.depth for tree in range(how.trees)}
        units = [(k, 0, list(range(k, min(k + TASK_TREES, how.trees)))) for k in range(0, how.trees, TASK_TREES)]
    members = {(tree, node): trees for tree, node, trees in units}
    nodes_of: dict[int, list[int]] = {}
    for tree, node, _ in units:
        nodes_of.setdefault(tree, []).append(node)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            bins, labels, ids = _unpacked(row)
            for tree, nodes in nodes_of.items():
                at = np.where(draws(ids, how.seed, tree) > 0, leaves(tops[tree], bins), -1) if tops else np.zeros(row.n, int)
                part = [(node, np.flatnonzero(at == node)) for node in nodes]
                yield pd.DataFrame([{"tree": tree, "node": node, "block": row.block, "n": len(k), "bins": bins[k].tobytes(),
                                     "labels": labels[k].tobytes(), "ids": ids[k].tobytes()} for node, k in part if len(k)],
                                   columns=["tree", "node", "block", "n", "bins", "labels", "ids"])

    def finish(parts: pd.DataFrame) -> pd.DataFrame:
        first, node = int(parts["tree"][0]), int(parts["node"][0])
        bins, labels, ids = (np.concatenate(x) for x in zip(*map(_unpacked, parts.itertuples()), strict=True))
        grown = ((tree, grow_tree(bins, labels, draws(ids, how.seed, tree), how.n_classes, depths[tree, node], how.least, how.rng(tree, node)))
                 for tree in members[first, node])
        return pd.DataFrame([{"tree": tree, "node": node, "nodes": nodes.tobytes()} for tree, nodes in grown])

    tasks = max(1, min(len(units), 4 * blocks.sparkSession.sparkContext.defaultParallelism))
    return tops, (blocks.mapInPandas(deal, "tree int, node int, " + BLOCK_SCHEMA).repartition(tasks, "tree", "node")
                  .groupBy("tree", "node").applyInPandas(finish, TREE_SCHEMA))


def _joined(top: np.ndarray, parts: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """A tree with the ``parts`` grown from its upper nodes."""
    out, end = [top.copy()], len(top)
    for node, part in parts:
        part = part.copy()
        places = np.concatenate([[node], end + np.arange(len(part) - 1)])
        part["below"] = places[part["below"]]
        out[0][node] = part[0]
        out.append(part[1:])
        end += len(part) - 1
    return np.concatenate(out)


class Forest:
    """The trees; ``transform`` adds each class's ``probability`` and the ``prediction``, as Spark's own models do."""

    def __init__(self, trees: list[np.ndarray], edges: np.ndarray):
        self.trees, self.edges = trees, edges

    @classmethod
    def fit(cls, rows: DataFrame, n_classes: int, params: dict) -> Forest:
        """Train on ``company_id``, ``selected`` (the features) and ``label_index``.

        Needs ``num_trees``, ``max_depth``, ``min_rows_per_leaf`` and ``seed``.
        """
        edges = find_edges(rows)
        blocks = pack(rows, edges).persist()
        try:
            tops, grown = grow(blocks, blocks.agg(F.sum("n")).first()[0], growth(edges, n_classes, params))
            return cls(joined_trees(tops, grown.collect(), n_classes), edges)
        finally:
            blocks.unpersist()

    def transform(self, rows: DataFrame) -> DataFrame:
        ship_package(rows.sparkSession)
        trees, edges = self.trees, self.edges

        @F.pandas_udf("array<double>")
        def score(features: pd.Series) -> pd.Series:
            bins = to_bins(np.stack(features), edges)
            votes = sum(t["share"][leaves(t, bins)].astype(float) for t in trees)
            return pd.Series(list(votes / votes.sum(1, keepdims=True)))

        scored = rows.withColumn("probability", score(vector_to_array("selected")))
        return scored.withColumn("prediction", (F.array_position("probability", F.array_max("probability")) - 1).cast("double"))

    def importances(self) -> list[float]:
        """What each feature's splits were worth, each tree counting alike, summing to 1."""
        found = np.zeros(len(self.edges))
        for tree in self.trees:
            found += np.bincount(tree["feature"], tree["gain"], len(found)) / (tree["gain"].sum(dtype=float) or 1)
        return (found / (found.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        rows = [(k, 0, bytearray(tree.tobytes())) for k, tree in enumerate(self.trees)] + [(-1, 0, bytearray(self.edges.tobytes()))]
        SparkSession.getActiveSession().createDataFrame(rows, TREE_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, path: str, n_classes: int) -> Forest:
        rows = sorted(SparkSession.getActiveSession().read.parquet(path).collect(), key=lambda r: r["tree"])
        return cls([np.frombuffer(r["nodes"], node_type(n_classes)) for r in rows[1:]],
                   np.frombuffer(rows[0]["nodes"]).reshape(-1, BINS - 1))


def growth(edges: np.ndarray, n_classes: int, params: dict) -> Growth:
    return Growth(n_classes, len(edges), int(params["num_trees"]), int(params["max_depth"]), int(params["min_rows_per_leaf"]),
                  int(params["seed"]))


def joined_trees(tops: list[np.ndarray], grown: list, n_classes: int) -> list[np.ndarray]:
    """Whole trees in order from what :func:`grow` returns."""
    parts: dict[int, list] = {}
    for row in sorted(grown, key=lambda r: (r["tree"], r["node"])):
        parts.setdefault(row["tree"], []).append((row["node"], np.frombuffer(row["nodes"], node_type(n_classes))))
    if tops:
        return [_joined(top, parts.get(tree, [])) for tree, top in enumerate(tops)]
    return [parts[tree][0][1] for tree in sorted(parts)]


def search(rows: DataFrame, validation: DataFrame, n_classes: int) -> tuple[Callable[[dict], float], Callable[[], None]]:
    """A function from parameters to the validation accuracy of the forest trained with them, and one that frees what it keeps.

    Rows are packed once for all forests.  The trees vote in tasks and aren't sent to the driver.
    """
    edges = find_edges(rows)
    blocks, held = pack(rows, edges).persist(), pack(validation, edges).persist()
    n_rows = blocks.agg(F.sum("n")).first()[0]
    dealt = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(VOTE_TASKS - 1))))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes: dict = {}
        for row in (r for batch in batches for r in batch.itertuples()):
            bins, _, _ = _unpacked(row)
            nodes = np.frombuffer(row.nodes, node_type(n_classes))
            inside = np.arange(row.n)
            if row.top is not None:
                inside = np.flatnonzero(leaves(np.frombuffer(row.top, node_type(n_classes)), bins) == row.node)
            found = votes.setdefault(row.block, (row.labels, np.zeros((row.n, n_classes))))[1]
            found[inside] += nodes["share"][leaves(nodes, bins[inside])]
        for block, (labels, found) in votes.items():
            yield pd.DataFrame([{"block": block, "labels": labels, "votes": found.tobytes()}])

    def count_hits(parts: pd.DataFrame) -> pd.DataFrame:
        labels = np.frombuffer(parts["labels"][0], np.int16)
        found = sum(np.frombuffer(v) for v in parts["votes"]).reshape(len(labels), n_classes)
        return pd.DataFrame([{"hits": int((found.round(6).argmax(1) == labels).sum()), "n": len(labels)}])

    def accuracy(params: dict) -> float:
        tops, grown = grow(blocks, n_rows, growth(edges, n_classes, params))
        upper = [(k, 0, bytearray(top.tobytes())) for k, top in enumerate(tops)]
        upper = rows.sparkSession.createDataFrame(upper, TREE_SCHEMA)
        # Upper nodes vote for the rows that end in them; they have no shares where a task grew the rest.
        trees = (grown.join(upper.select("tree", F.col("nodes").alias("top")), "tree", "left")
                 .unionByName(upper.withColumn("top", F.lit(None).cast("binary"))))
        scored = (trees.withColumn("part", F.col("tree") % VOTE_TASKS).hint("merge").join(dealt, "part")
                  .mapInPandas(vote, "block long, labels binary, votes binary")
                  .groupBy("block").applyInPandas(count_hits, "hits long, n long"))
        hits, n = scored.agg(F.sum("hits"), F.sum("n")).first()
        return hits / n

    return accuracy, lambda: (blocks.unpersist(), held.unpersist())
