"""How well the rating models do on companies they did not learn from, and what describes them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creditlens.functions.scale import RATING_SCALE
from creditlens.ml.calibrated import corrected_probabilities, fit_correction
from creditlens.ml.model import BOOSTED_DEFAULTS, RatingModel
from creditlens.plans import modeling


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def forest(spark, base):
    return modeling.trained_model(spark, base)


def split_rows(model: RatingModel, rows) -> dict:
    return {r["split"]: r for r in model.split_accuracy(rows).collect()}


def test_forest_beats_the_majority_and_the_last_rating(spark, base, forest):
    model, rows = forest
    found = split_rows(model, rows)["validation"]
    assert found["n"] >= 100 and found["accuracy"] > found["majority_accuracy"]
    dates = modeling._labels(spark, base).select("company_id", "label_date", "label", "split").filter("split = 'validation'")
    known = spark.read.parquet(f"{base}/credit_ratings.parquet").filter(F.col("rating").isin(RATING_SCALE))
    last = (known.join(dates, "company_id").filter("date < label_date").groupBy("company_id", "label")
            .agg(F.max_by("rating", F.struct("date", "action_id")).alias("last")))
    stays = last.filter("last = label").count() / found["n"]
    assert found["accuracy"] >= stays


def test_boosted_trees_beat_the_majority(forest):
    model, rows = forest
    boosted = RatingModel(model.features, "boosted_trees", BOOSTED_DEFAULTS)
    boosted.state, boosted.labels = model.state, model.labels
    boosted.fit_classifier(rows.filter("split = 'train'"))
    found = split_rows(boosted, rows)["validation"]
    assert found["accuracy"] > found["majority_accuracy"]

    correction = fit_correction(boosted, rows.filter("split = 'train'"))
    held = rows.filter("split != 'train'")
    likely = corrected_probabilities(boosted, held, correction).join(held.select("company_id", "label"), "company_id").cache()
    error = lambda c: F.avg((F.col(c) - (F.col("rating") == F.col("label")).cast("double")) ** 2)
    raw, corrected = likely.agg(error("raw_probability"), error("probability")).first()
    assert corrected < raw
    sums = likely.groupBy("company_id").agg(F.sum("raw_probability").alias("a"), F.sum("probability").alias("b"))
    assert sums.filter("abs(a - 1) > 1e-9 or abs(b - 1) > 1e-9").isEmpty()


def test_summary_describes_the_model(forest):
    model, _ = forest
    row = model.summary().first()
    assert row["model_type"] == "random_forest" and row["params"]["num_trees"] == "100"
    assert row["n_features"] == len(row["feature_names"]) == len(model.importances)
    top = [(t["feature"], t["importance"]) for t in row["top_features"]]
    assert len(top) == 10 and top == sorted(top, key=lambda t: (-t[1], t[0]))
    assert sum(model.importances) == pytest.approx(1)
