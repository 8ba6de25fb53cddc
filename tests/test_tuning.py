"""Tuning inside the full run: the chosen trial, its refit and the files written."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from creditlens.ml import model as rating_model
from creditlens.plans import modeling


@pytest.mark.parametrize(("model_type", "fewer"), [("random_forest", {"num_trees": (5, 10)}),
                                                  ("boosted_trees", {"num_rounds": (3, 6)})])
def test_tuned_run_saves_the_chosen_model(spark, sf001, tmp_path, monkeypatch, model_type, fewer):
    tables = []

    def keep(*args, **kwargs):
        tables.append(rating_model.tune_model(*args, **kwargs))
        return tables[0]

    monkeypatch.setattr(modeling, "tune_model", keep)
    ranges = rating_model.TUNING_RANGES[model_type] | fewer
    monkeypatch.setitem(rating_model.TUNING_RANGES, model_type, ranges)
    rows = modeling.tuned_rating_run(spark, sf001, str(tmp_path / "run"), model_type, n_trials=3).collect()
    trials = tables[0][0].orderBy("trial").collect()
    best = max(t["validation_accuracy"] for t in trials)
    chosen = [t for t in trials if t["chosen"]]
    assert chosen == [t for t in trials if t["validation_accuracy"] == best][:1]
    saved = json.loads(spark.read.text(str(tmp_path / "run/model/metadata"))
                       .first()["value"])
    assert saved["model_type"] == model_type
    assert {k: saved["params"][k] for k in ranges} == {k: chosen[0][k] for k in ranges}
    assert {r["original_rating"] for r in rows} <= set(saved["labels"])
    assert spark.read.csv(str(tmp_path / "run/calibrated_ratings"), header=True).count() == len(rows)
    assert spark.read.text(str(tmp_path / "run/metrics")).count() > 2


def test_boosted_trials_fill_the_cores(spark, sf001, monkeypatch):
    workers = []

    class Pool(ThreadPoolExecutor):
        def __init__(self, max_workers):
            workers.append(max_workers)
            super().__init__(max_workers)

    # The training rows lie in more partitions than there are cores, but a trial takes one task.
    monkeypatch.setattr(rating_model, "TRAINING_ROWS", 10)
    monkeypatch.setattr(rating_model, "ThreadPoolExecutor", Pool)
    monkeypatch.setitem(rating_model.TUNING_RANGES, "boosted_trees",
                        rating_model.TUNING_RANGES["boosted_trees"] | {"num_rounds": (2, 3)})
    assert modeling.tune_boosted_trees(spark, sf001, n_trials=2).count() == 2
    assert workers == [spark.sparkContext.defaultParallelism]


def test_tasks_of_a_forest_grow_slower_than_its_rows(spark, monkeypatch):
    for name, value in (("TRAINING_ROWS", 1), ("SMALL_TASKS", 3), ("MORE_ROWS", 50)):
        monkeypatch.setattr(rating_model, name, value)
    rows = spark.range(100).withColumnRenamed("id", "company_id")
    assert rating_model._stable_order(rows).rdd.getNumPartitions() == 6
    assert rating_model._stable_order(rows.limit(2)).rdd.getNumPartitions() == 3
