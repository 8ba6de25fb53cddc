"""Boosted trees for many classes: splits against trying every cut, planted classes, saving and shards."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from creditlens.ml import boosting
from creditlens.ml.boosting import BINS, LEAST, SHRINKAGE, BoostedTrees, grow_trees

PARAMS = {"num_rounds": 25, "learning_rate": 0.3, "max_depth": 3, "row_share": 1.0, "column_share": 1.0, "seed": 5}


def planted(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Made-up rows whose class follows from two of six columns."""
    x = np.random.default_rng(seed).normal(size=(n, 6)).round(2)
    return x, (x[:, 1] > 0).astype(int) + 2 * (x[:, 4] > 0.5)


def test_best_splits_equal_trying_every_cut():
    rng = np.random.default_rng(2)
    bins, node = rng.integers(0, BINS, (200, 4)), rng.integers(0, 3, 200)
    slopes, bend = rng.normal(size=(200, 2)), rng.uniform(0.1, 1, 200)
    gains, features, cuts = boosting._splits(bins, node, 3, slopes, bend)
    part = lambda rows: (slopes[rows].sum(0) ** 2).sum() / (bend[rows].sum() + SHRINKAGE)
    for k in range(3):
        tried = {}
        for f in range(4):
            for cut in range(BINS):
                low, high = (node == k) & (bins[:, f] <= cut), (node == k) & (bins[:, f] > cut)
                if min(bend[low].sum(), bend[high].sum()) >= LEAST:
                    tried[f, cut] = part(low) + part(high) - part(node == k)
        assert gains[k] == pytest.approx(max(tried.values())) == pytest.approx(tried[features[k], cuts[k]])


def test_planted_classes_are_learned_and_repeat():
    x, y = planted(600)
    trees, again = grow_trees(x, y, 4, PARAMS), grow_trees(x, y, 4, PARAMS)
    assert trees == again and len(trees) == 26
    held, truth = planted(400, 9)
    assert (sum(t.scores(held) for t in trees).argmax(1) == truth).mean() > 0.9
    shared = grow_trees(x, y, 4, {**PARAMS, "row_share": 0.5, "column_share": 0.7})
    assert (sum(t.scores(held) for t in shared).argmax(1) == truth).mean() > 0.9
    assert len(grow_trees(x[:1], y[:1], 4, PARAMS)) == 26


def test_shards_save_and_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(boosting, "SHARD_ROWS", 400)
    x, y = planted(1000)
    rows = spark.createDataFrame([(f"c{k}", Vectors.dense(v), float(c)) for k, (v, c) in enumerate(zip(x.tolist(), y, strict=True))],
                                 ["company_id", "selected", "label_index"])
    model = BoostedTrees.fit(rows, 4, PARAMS)
    assert len(model.shards) == 3
    scored = model.transform(rows)
    assert scored.filter("prediction = label_index").count() > 950
    found = model.importances()
    assert sum(found) == pytest.approx(1) and found[1] + found[4] > 0.9
    model.save(str(tmp_path / "trees"))
    loaded = BoostedTrees.load(str(tmp_path / "trees"), 6)
    assert loaded.transform(rows).select("rawPrediction").collect() == scored.select("rawPrediction").collect()
