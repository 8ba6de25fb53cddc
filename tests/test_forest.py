"""The random forest: splits against trying every cut, planted classes, large nodes, saving and searching."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from creditlens.ml import forest
from creditlens.ml.forest import BINS, Forest

PARAMS = {"num_trees": 12, "max_depth": 8, "min_rows_per_leaf": 2, "seed": 5}


def made_up(spark, n: int, seed: int = 1):
    """Made-up rows whose class follows from two of six columns."""
    x = np.random.default_rng(seed).normal(size=(n, 6)).round(2)
    y = (x[:, 1] > 0).astype(int) + 2 * (x[:, 4] > 0.5)
    return spark.createDataFrame([(f"c{seed}-{k}", Vectors.dense(v), float(c)) for k, (v, c) in enumerate(zip(x.tolist(), y, strict=True))],
                                 ["company_id", "selected", "label_index"])


def test_best_splits_equal_trying_every_cut():
    rng = np.random.default_rng(2)
    bins, labels, weights = rng.integers(0, BINS, (300, 4)), rng.integers(0, 3, 300), rng.integers(1, 4, 300)
    node, columns = rng.integers(0, 3, 300), np.array([[0, 2], [1, 3], [3, 0]])
    gains, places, cuts = forest.best_splits(forest.histograms(bins, labels, weights, node, columns, 3), 5)

    def purity(rows):
        counts = np.bincount(labels[rows], weights[rows], 3)
        return (counts ** 2).sum() / counts.sum()

    for k in range(3):
        tried = {}
        for place, column in enumerate(columns[k]):
            for cut in range(BINS):
                low, high = (node == k) & (bins[:, column] <= cut), (node == k) & (bins[:, column] > cut)
                if min(weights[low].sum(), weights[high].sum()) >= 5:
                    tried[place, cut] = purity(low) + purity(high) - purity(node == k)
        assert gains[k] == pytest.approx(max(tried.values())) == pytest.approx(tried[places[k], cuts[k]])


def test_rows_are_drawn_as_often_as_there_are():
    drawn = forest.draws(np.arange(100_000, dtype=np.uint64), 42, 3)
    assert drawn.mean() == pytest.approx(1, abs=0.02) and (drawn == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)


@pytest.mark.parametrize("task_rows", [50_000, 200])
def test_planted_classes_are_learned_whoever_grows_the_nodes(spark, tmp_path, monkeypatch, task_rows):
    monkeypatch.setattr(forest, "TASK_ROWS", task_rows)
    rows, held = made_up(spark, 1500), made_up(spark, 500, 9)
    model = Forest.fit(rows, 4, PARAMS)
    assert len(model.trees) == 12 and all(forest._depth_of(t, len(t) - 1) <= 8 for t in model.trees)
    scored = model.transform(held)
    right = scored.filter("prediction = label_index").count() / 500
    assert right > 0.9
    found = model.importances()
    assert sum(found) == pytest.approx(1) and found[1] + found[4] > 0.8
    again = Forest.fit(rows.repartition(5), 4, PARAMS)
    assert all((a == b).all() for a, b in zip(model.trees, again.trees, strict=True))
    model.save(str(tmp_path / "trees"))
    loaded = Forest.load(str(tmp_path / "trees"), 4)
    assert loaded.transform(held).select("probability").collect() == scored.select("probability").collect()
    accuracy, release = forest.search(rows, held, 4)
    assert accuracy(PARAMS) == pytest.approx(right, abs=0.003)
    unknown = held.withColumn("label_index", F.lit(None).cast("double"))
    release()
    assert forest.search(rows, unknown, 4)[0](PARAMS) == 0
