"""Class probabilities that match how often each rating really occurs.

A model is too sure of itself, most of all on companies that it learned from.  So the
training companies are scored by models that did not see them, and an isotonic
regression learns what share of such scores come true.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .model import RatingModel

FOLDS = 3
#: Least probability before a company's probabilities are made to sum to 1.
LEAST = 1e-6


def fit_correction(model: RatingModel, train: DataFrame, folds: int = FOLDS, seed: int = 42) -> IsotonicRegressionModel:
    """Learn from prepared ``train`` rows how often a class comes true at each probability that ``model``'s kind gives it."""
    fold = F.pmod(F.xxhash64(F.lit(seed), "company_id"), F.lit(folds))
    scored = None
    for k in range(folds):
        part = RatingModel(model.features, model.model_type, model.params)
        part.state, part.labels = model.state, model.labels
        seen, held = train.filter(fold != k), train.filter(fold == k)
        if seen.isEmpty() or held.isEmpty():
            seen = held = train
        part.fit_classifier(seen)
        found = checkpointed(part.predict_probabilities(held))
        scored = found if scored is None else scored.unionByName(found)
    outcomes = scored.join(train.select("company_id", "label"), "company_id").select(
        F.col("probability").alias("raw"), (F.col("rating") == F.col("label")).cast("double").alias("outcome"))
    return IsotonicRegression(featuresCol="raw", labelCol="outcome", predictionCol="corrected").fit(outcomes)


def corrected_probabilities(model: RatingModel, rows: DataFrame, correction: IsotonicRegressionModel) -> DataFrame:
    """``company_id``, ``rating``, ``raw_probability`` and ``probability``; both sum to 1 per company."""
    raw = model.predict_probabilities(rows).withColumnRenamed("probability", "raw_probability").withColumn(
        "raw", F.col("raw_probability"))
    likely = F.greatest("corrected", F.lit(LEAST))
    # A company has a row per rating of the scale at most.
    return correction.transform(raw).select(
        "company_id", "rating", "raw_probability",
        (likely / F.sum(likely).over(Window.partitionBy("company_id"))).alias("probability"))
