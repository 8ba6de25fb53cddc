"""Model invariants: guards before training, determinism, labels, probabilities, round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.ml.features import CompanyFeatures
from creditlens.ml.model import NotTrainedError, RatingModel
from creditlens.plans import modeling


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modeling.trained_model(spark, sf001, "random_forest", {"num_trees": 20})


def test_guards(spark, sf001):
    model = RatingModel(modeling._features(spark, sf001))
    with pytest.raises(NotTrainedError):
        model.predict(modeling._labels(spark, sf001))
    with pytest.raises(NotTrainedError):
        model.save("/nonexistent/never-written")
    with pytest.raises(ValueError):
        RatingModel(modeling._features(spark, sf001), "linear")


def test_predictions_use_training_labels_and_repeat(spark, sf001, trained):
    model, rows = trained
    first = {r["company_id"]: r["predicted_rating"] for r in model.predict(rows).collect()}
    train_labels = {r["label"] for r in rows.filter(F.col("split") == "train").collect()}
    assert set(first.values()) <= train_labels
    again = RatingModel(modeling._features(spark, sf001), "random_forest", {"num_trees": 20})
    labelled = modeling._labels(spark, sf001)
    again.train(labelled.filter(F.col("split") == "train"), all_rows=labelled)
    second = {r["company_id"]: r["predicted_rating"] for r in again.predict(again.prepared).collect()}
    assert first == second


def test_probabilities_sum_to_one_and_match_prediction(trained):
    model, rows = trained
    test = rows.filter(F.col("split") == "test")
    probs = model.predict_probabilities(test).collect()
    by_company: dict = {}
    for r in probs:
        by_company.setdefault(r["company_id"], []).append((r["probability"], r["rating"]))
    preds = {r["company_id"]: r["predicted_rating"] for r in model.predict(test).collect()}
    for company, pairs in by_company.items():
        assert sum(p for p, _ in pairs) == pytest.approx(1.0)
        assert len(pairs) == len(model.labels)
        best = max(p for p, _ in pairs)
        assert preds[company] in {r for p, r in pairs if p == best}


def test_features_are_laid_out_without_running_a_job(spark, trained):
    model, rows = trained
    spark.sparkContext.setJobGroup("features", "features")
    model.features.transform(model.state, rows.select("company_id", "label_date"))
    found = spark.sparkContext.statusTracker().getJobIdsForGroup("features")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not found


def test_importances_and_round_trip(spark, sf001, trained, tmp_path):
    model, rows = trained
    imp = model.top_features().collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))
    assert len(model.top_features(5).collect()) == 5
    model.save(str(tmp_path / "m"))
    loaded = RatingModel.load(str(tmp_path / "m"), modeling._features(spark, sf001))
    assert loaded.feature_names() == model.feature_names()
    assert loaded.importances == model.importances
    raw = modeling._labels(spark, sf001)
    before = {r["company_id"]: r["predicted_rating"] for r in model.predict(rows).collect()}
    after = {r["company_id"]: r["predicted_rating"] for r in loaded.predict(raw).collect()}
    assert before == after


def test_a_saved_model_scores_companies_without_fitting(spark, sf001, trained, tmp_path, monkeypatch):
    model, _ = trained
    model.save(str(tmp_path / "m"))

    def fit(*_):
        raise AssertionError("scoring must not fit")

    monkeypatch.setattr(CompanyFeatures, "fit", fit)
    scored = modeling.score_companies(spark, sf001, str(tmp_path / "m")).collect()
    companies = spark.read.parquet(f"{sf001}/companies.parquet").select("company_id").distinct().collect()
    assert sorted(r["company_id"] for r in scored) == sorted(r["company_id"] for r in companies)
    assert {r["predicted_rating"] for r in scored} <= set(model.labels)


def test_a_missing_prior_rating_is_not_the_best_one(trained):
    model, rows = trained
    at = model.feature_names().index("prior_rating_index")
    updates = model.feature_names().index("rating_updates")
    vectors = [r["features"] for r in rows.select("features").collect()]
    unrated = [v for v in vectors if v[updates] == 0]
    assert unrated and all(v[at] == -1 for v in unrated)
    assert all(v[at] >= -1 for v in vectors)


def test_no_company_crosses_splits(spark, sf001):
    rows = modeling._labels(spark, sf001).collect()
    ids = [r["company_id"] for r in rows]
    assert len(ids) == len(set(ids))


def test_boosted_trees_small(spark, sf001):
    model = RatingModel(modeling._features(spark, sf001), "xgboost", {"num_rounds": 3, "max_depth": 3})
    assert model.model_type == "boosted_trees"
    labelled = modeling._labels(spark, sf001)
    model.train(labelled.filter(F.col("split") == "train"), all_rows=labelled)
    test = model.prepared.filter(F.col("split") == "test")
    preds = {r["company_id"]: r["predicted_rating"] for r in model.predict(test).collect()}
    assert set(preds.values()) <= set(model.labels)
    sums: dict = {}
    for r in model.predict_probabilities(test).collect():
        sums[r["company_id"]] = sums.get(r["company_id"], 0.0) + r["probability"]
    assert all(v == pytest.approx(1.0) for v in sums.values())
    assert sum(model.importances) == pytest.approx(1.0)


def test_unseen_category_fails_unless_kept(spark):
    from creditlens.operators.categories import apply_categories, fit_categories
    fitted_on = spark.createDataFrame([("C1", "energy", "small", "NO", None)],
                                      "company_id string, industry string, size string, "
                                      "country string, region string")
    state = fit_categories(fitted_on)
    new = spark.createDataFrame([("C2", "banking", "small", "NO", "Europe")], fitted_on.schema)
    with pytest.raises(Exception, match="unseen industry value: banking"):
        apply_categories(new, state, unseen="error").collect()
    kept = apply_categories(new, state, unseen="keep").first()
    assert kept["industry_code"] == len(state["industry"]) and kept["size_code"] == 0
    assert kept["region_code"] == len(state["region"])
