"""Model jobs: labels, splits, feature tables, training, scoring and the full run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml.calibrated import corrected_probabilities, fit_correction
from ..ml.features import CompanyFeatures, company_scalar_features, labelled_companies, training_labels
from ..ml.model import RatingModel, tune_model
from ..ml.news_signal import with_news_signal
from ..operators import calibration as cal
from ..operators import evaluation
from ..operators.sentiment import sentiment_features
from ..operators.split import assign_splits
from ..session import fresh_folder
from ..sources import tables


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.read_table(spark, base, name)


def _features(spark: SparkSession, base: str) -> CompanyFeatures:
    return CompanyFeatures(_t(spark, base, "companies"), _t(spark, base, "financial_metrics"),
                           _t(spark, base, "credit_ratings"), _t(spark, base, "news_articles"))


def _labels(spark: SparkSession, base: str) -> DataFrame:
    return training_labels(_t(spark, base, "companies"), _t(spark, base, "credit_ratings"))


def trained_model(spark: SparkSession, base: str, model_type: str = "random_forest",
                  params: dict | None = None) -> tuple[RatingModel, DataFrame]:
    """A model trained on the training split of ``base``, and the prepared rows.

    Every call trains anew on the tables as they are; callers that describe one
    model in several ways keep it.
    """
    labelled = _labels(spark, base).persist()
    model = RatingModel(_features(spark, base), model_type, params)
    model.train(labelled.filter(F.col("split") == "train"), all_rows=labelled)
    return model, model.prepared


# ---------------------------------------------------------------- labels and features

def split_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Seeded exact-size split of the distinct companies."""
    return assign_splits(_t(spark, base, "companies"), "company_id", seed=42)


def training_labels_job(spark: SparkSession, base: str) -> DataFrame:
    """Labelled companies with their latest on-scale rating and split."""
    return _labels(spark, base).select("company_id", "label", "split")


def company_scalar_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Numeric model input of each labelled company over whole-table statistics."""
    return company_scalar_features(_t(spark, base, "companies"), _t(spark, base, "financial_metrics"),
                                   _t(spark, base, "credit_ratings"))


def prepare_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature matrix of every labelled company with state fitted on the training split.

    Columns: ``company_id, split, label, features`` (array, in the order of
    ``feature_names``) and ``feature_names``.
    """
    model = RatingModel(_features(spark, base))
    labelled = _labels(spark, base)
    model.state = model.features.fit(labelled.filter(F.col("split") == "train"))
    names = model.state.feature_names()
    rows = model.features.transform(model.state, labelled)
    return rows.select("company_id", "split", "label",
                       _vector_array("features").alias("features"),
                       F.array(*[F.lit(n) for n in names]).alias("feature_names"))


def transform_new_data(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows for every company outside the training split, using the state
    fitted on training companies; unseen categories get their own code.

    Companies without a label use all their rating actions (cut-off after
    the newest action)."""
    model = RatingModel(_features(spark, base))
    labelled = _labels(spark, base)
    model.state = model.features.fit(labelled.filter(F.col("split") == "train"))
    comp = _t(spark, base, "companies").select("company_id").dropDuplicates(["company_id"])
    cutoff = _after_newest_action(spark, base)
    new_rows = (comp.join(labelled.filter(F.col("split") == "train"), "company_id", "left_anti")
                .join(labelled.select("company_id", "label_date"), "company_id", "left")
                .withColumn("label_date", F.coalesce("label_date", cutoff)))
    rows = model.features.transform(model.state, new_rows, unseen="keep")
    return rows.select("company_id", _vector_array("features").alias("features"))


def _after_newest_action(spark: SparkSession, base: str) -> Column:
    """The day after the newest rating action; without actions there is no history, and any day will do."""
    newest = _t(spark, base, "credit_ratings").agg(F.max("date")).first()[0]
    return F.date_add(F.lit(newest or date(1970, 1, 1)), 1)


def score_companies(spark: SparkSession, base: str, model_folder: str) -> DataFrame:
    """Predicted rating of every company in ``base`` by the model saved in ``model_folder``.

    Nothing is fitted: the saved vocabulary, categories and statistics apply, also
    to companies that the model never saw.  All rating actions count as history.
    """
    model = RatingModel.load(model_folder, _features(spark, base))
    companies = _t(spark, base, "companies").select("company_id").distinct()
    return (model.predict(companies.withColumn("label_date", _after_newest_action(spark, base)))
            .select("company_id", "predicted_rating"))


def score_new_companies(spark: SparkSession, base: str, model_folder: str | None = None,
                        folder: str | None = None) -> DataFrame:
    """Rate the companies that have no usable rating yet, with a saved model.

    Nothing is fitted on them, so a company's row doesn't depend on the others.
    Without ``model_folder``, the default forest is trained and saved first.
    The calibrated ratings are written as headed CSV to ``folder``.
    """
    if model_folder is None:
        model_folder = fresh_folder(spark, "rating-model")
        trained_model(spark, base)[0].save(model_folder)
    companies, ratings = _t(spark, base, "companies"), _t(spark, base, "credit_ratings")
    model = RatingModel.load(model_folder, _features(spark, base))
    new = (companies.select("company_id").distinct()
           .join(labelled_companies(companies, ratings), "company_id", "left_anti")
           .withColumn("label_date", _after_newest_action(spark, base)))
    scored = model.predict(new).select("company_id", "predicted_rating",
                                       F.array_max(model.class_probabilities()).alias("probability"))
    scores = sentiment_features(_t(spark, base, "sentiment_logits"), _t(spark, base, "news_articles"))
    out = cal.calibrate(scored, "predicted_rating", companies, _t(spark, base, "industry_adjustments"),
                        _t(spark, base, "market_conditions"), sentiment=scores)
    out = out.select("company_id", "predicted_rating", "probability", "calibrated_rating")
    target = folder or fresh_folder(spark, "new-ratings")
    tables.write_csv(out, target)
    return tables.read_csv(spark, target, out.schema)


def _vector_array(col: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))


# ---------------------------------------------------------------- training and scoring

def train_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Train and validation accuracy of the default random forest."""
    model, labelled = trained_model(spark, base, "random_forest")
    return model.split_accuracy(labelled)


def train_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Train and validation accuracy of the boosted-tree model."""
    model, labelled = trained_model(spark, base, "boosted_trees")
    return model.split_accuracy(labelled)


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Class report of the default forest on the validation split."""
    model, labelled = trained_model(spark, base, "random_forest")
    scored = model.predict(labelled.filter(F.col("split") == "validation"))
    pairs = scored.select(F.lit("validation").alias("split"), F.col("label").alias("true"),
                          F.col("predicted_rating").alias("predicted"))
    return evaluation.classification_report(pairs, group="split")


def tune_hyperparameters(spark: SparkSession, base: str, n_trials: int = 100) -> DataFrame:
    """Trial table of a seeded forest parameter search (the chosen one is refitted)."""
    labelled = _labels(spark, base).persist()
    table, _ = tune_model(_features(spark, base), labelled, n_trials=n_trials, seed=42)
    return table


def tune_boosted_trees(spark: SparkSession, base: str, n_trials: int = 100) -> DataFrame:
    """Trial table of a seeded search for boosted-tree parameters (the chosen one is refitted)."""
    labelled = _labels(spark, base).persist()
    table, _ = tune_model(_features(spark, base), labelled, n_trials=n_trials, seed=42, model_type="boosted_trees")
    return table


def news_signal_uplift(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy per split of the default forest without and with news sentiment and topics as inputs."""
    model, rows = trained_model(spark, base)
    enriched = with_news_signal(rows, _t(spark, base, "news_articles"), _t(spark, base, "sentiment_logits"),
                                _t(spark, base, "topic_replies")).persist()
    informed = RatingModel(model.features)
    informed.state, informed.labels = model.state, model.labels
    informed.fit_classifier(enriched.filter(F.col("split") == "train"))
    hit = (F.col("predicted_rating") == F.col("label")).cast("double")
    scored = model.predict(rows).select(F.lit("base").alias("feature_set"), "split", hit.alias("hit")).unionByName(
        informed.predict(enriched).select(F.lit("with_news").alias("feature_set"), "split", hit.alias("hit")))
    every = spark.createDataFrame([(f, s) for f in ("base", "with_news") for s in ("train", "validation", "test")],
                                  "feature_set string, split string")
    return every.join(scored, ["feature_set", "split"], "left").groupBy("feature_set", "split").agg(
        F.count("hit").alias("n"), F.avg("hit").alias("accuracy"))


def company_feature_importance_drift(spark: SparkSession, base: str, cutoff: date = date(2026, 3, 31)) -> DataFrame:
    """Importances of the default forest trained on rows up to ``cutoff`` and on all rows, side by side."""
    companies = _t(spark, base, "companies")
    dated = [_t(spark, base, name) for name in ("financial_metrics", "credit_ratings", "news_articles")]
    versions = []
    for metrics, ratings, news in ([t.filter(F.col("date") <= F.lit(cutoff)) for t in dated], dated):
        features = CompanyFeatures(companies, metrics, ratings, news)
        labelled = training_labels(companies, ratings)
        model = RatingModel(features).train(labelled.filter(F.col("split") == "train"))
        versions.append(dict(zip(model.state.input_names(), model.importances, strict=True)))
        features.unpersist()
    before, after = versions
    rows = [(name, before.get(name, 0.0), after.get(name, 0.0)) for name in sorted(before | after)]
    return spark.createDataFrame(rows, "feature string, importance_before double, importance_after double") \
        .withColumn("change", F.col("importance_after") - F.col("importance_before"))


def predict_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Predicted rating of each test company."""
    model, labelled = trained_model(spark, base, "random_forest")
    return model.predict(labelled.filter(F.col("split") == "test")) \
        .select("company_id", "predicted_rating")


def predict_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every training label for each test company."""
    model, labelled = trained_model(spark, base, "random_forest")
    return model.predict_probabilities(labelled.filter(F.col("split") == "test"))


def calibrated_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every training label for each test company by boosted trees, before and after correction."""
    model, labelled = trained_model(spark, base, "boosted_trees")
    correction = fit_correction(model, labelled.filter(F.col("split") == "train"))
    return corrected_probabilities(model, labelled.filter(F.col("split") == "test"), correction)


def top_features(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Feature importances of the default forest, largest first."""
    model, _ = trained_model(spark, base, "random_forest")
    return model.top_features(n)


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Type, features, parameters and top ten features of the default forest."""
    model, _ = trained_model(spark, base, "random_forest")
    return model.summary()


def model_round_trip(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Save the default forest, load it back and score every labelled company with both."""
    model, labelled = trained_model(spark, base, "random_forest")
    path = folder or fresh_folder(spark, "rating-model")
    model.save(path)
    loaded = RatingModel.load(path, _features(spark, base))
    if (loaded.feature_names() != model.feature_names() or loaded.model_type != model.model_type
            or loaded.importances != model.importances):
        raise ValueError("loaded model metadata differs from the saved model")
    before = model.predict(labelled).select("company_id",
                                            F.col("predicted_rating").alias("predicted_before"))
    # The loaded copy rebuilds every feature from the source rows with its loaded state.
    raw_rows = _labels(spark, base)
    after = loaded.predict(raw_rows).select("company_id",
                                            F.col("predicted_rating").alias("predicted_after"))
    return before.join(after, "company_id", "full")


# ---------------------------------------------------------------- stored predictions

def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of stored predictions against latest ratings, per model version."""
    pairs = evaluation.prediction_pairs(_t(spark, base, "rating_predictions"),
                                        _t(spark, base, "credit_ratings"))
    return evaluation.accuracy(pairs)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class report of stored predictions, per model version."""
    pairs = evaluation.prediction_pairs(_t(spark, base, "rating_predictions"),
                                        _t(spark, base, "credit_ratings"))
    return evaluation.classification_report(pairs)


def calibrate_with_news_sentiment(spark: SparkSession, base: str,
                                  folder: str | None = None) -> DataFrame:
    """Calibrate every stored prediction with industry, market and news sentiment,
    write it as headed CSV to ``folder`` and return the written rows."""
    preds = _t(spark, base, "rating_predictions").select("prediction_id", "company_id",
                                                         "predicted_rating")
    sent = sentiment_features(_t(spark, base, "sentiment_logits"), _t(spark, base, "news_articles"))
    out = cal.calibrate(preds, "predicted_rating", _t(spark, base, "companies"),
                        _t(spark, base, "industry_adjustments"),
                        _t(spark, base, "market_conditions"), sentiment=sent)
    out = out.select("prediction_id", *cal.CALIBRATED_COLUMNS)
    target = folder or fresh_folder(spark, "calibrated-predictions")
    tables.write_csv(out, target)
    return tables.read_csv(spark, target, out.schema)


def rating_run(spark: SparkSession, base: str, folder: str | None = None,
               model_type: str = "random_forest", params: dict | None = None, n_trials: int = 0) -> DataFrame:
    """End-to-end run: load and check the sources, label and split companies, fit
    features and the classifier on train, predict the test split, calibrate
    with industry, market and news sentiment, and save ratings and model.

    Writes ``<folder>/calibrated_ratings`` (headed CSV), ``<folder>/model`` and
    ``<folder>/metrics`` (train and validation accuracy plus the validation
    class report, as JSON lines) and returns the calibrated test rows.  With
    ``n_trials``, the model's parameters are first tuned on the validation split,
    if it has companies.
    """
    companies = tables.load_companies(spark, base)
    news = tables.load_news(spark, base)
    ratings = tables.load_ratings(spark, base)
    metrics = tables.load_metrics(spark, base)
    labelled = training_labels(companies, ratings).persist()
    features = CompanyFeatures(companies, metrics, ratings, news)
    model = RatingModel(features, model_type, params)
    if n_trials and not labelled.filter(F.col("split") == "validation").isEmpty():
        _, model = tune_model(features, labelled, n_trials, model_type=model_type)
    else:
        model.train(labelled.filter(F.col("split") == "train"), all_rows=labelled)
    labelled.unpersist()
    labelled = model.prepared
    target = folder or fresh_folder(spark, "rating-run")
    model.save(f"{target}/model")

    acc = model.split_accuracy(labelled)
    val = model.predict(labelled.filter(F.col("split") == "validation"))
    report = evaluation.classification_report(
        val.select(F.lit("validation").alias("split"), F.col("label").alias("true"),
                   F.col("predicted_rating").alias("predicted")), group="split")
    acc.select(F.to_json(F.struct("*")).alias("value")).unionByName(
        report.select(F.to_json(F.struct("*")).alias("value"))) \
        .coalesce(1).write.mode("errorifexists").text(f"{target}/metrics")

    test = model.predict(labelled.filter(F.col("split") == "test")) \
        .select("company_id", "predicted_rating")
    sent = sentiment_features(_t(spark, base, "sentiment_logits"), news)
    out = cal.calibrate(test, "predicted_rating", companies, _t(spark, base, "industry_adjustments"),
                        _t(spark, base, "market_conditions"), sentiment=sent)
    out = out.select(*cal.CALIBRATED_COLUMNS)
    tables.write_csv(out, f"{target}/calibrated_ratings")
    model.prepared.unpersist()
    features.unpersist()
    return tables.read_csv(spark, f"{target}/calibrated_ratings", out.schema)


def tuned_rating_run(spark: SparkSession, base: str, folder: str | None = None, model_type: str = "random_forest",
                     n_trials: int = 100) -> DataFrame:
    """The end-to-end run with a forest or boosted trees whose parameters are tuned first."""
    return rating_run(spark, base, folder, model_type, n_trials=n_trials)
