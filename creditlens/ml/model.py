"""The rating classifier: training, tuning, prediction, evaluation and persistence.

Ratings are unordered classes indexed on the training split.  Two model
types exist: ``random_forest`` (:mod:`.forest`) and ``boosted_trees`` (:mod:`.boosting`;
MLlib's own are for two classes only).  A saved model keeps
the trees, the fitted feature state, the feature names, the importances and the type.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import UnivariateFeatureSelector, UnivariateFeatureSelectorModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scale import RATING_SCALE
from .boosting import BoostedTrees, shard_count
from .features import CompanyFeatures, FeatureState
from .forest import Forest, search

MODEL_TYPES = ("random_forest", "boosted_trees")
# Other names accepted for a model type, as older configurations spell them.
MODEL_TYPE_ALIASES = {"xgboost": "boosted_trees"}

# Default parameters per model type.
FOREST_DEFAULTS = {"num_trees": 100, "max_depth": 10, "min_rows_per_leaf": 1, "seed": 42}
BOOSTED_DEFAULTS = {"num_rounds": 100, "learning_rate": 0.1, "max_depth": 6, "row_share": 1.0, "column_share": 1.0,
                    "seed": 42}
# Search ranges of the tuning trials per model type; whole numbers stay whole.
TUNING_RANGES = {
    "random_forest": {"num_trees": (50, 300), "max_depth": (3, 30), "min_rows_per_leaf": (1, 10)},
    "boosted_trees": {"num_rounds": (50, 300), "learning_rate": (0.01, 0.3), "max_depth": (3, 15),
                      "row_share": (0.5, 1.0), "column_share": (0.5, 1.0)}}


class NotTrainedError(RuntimeError):
    """Raised when predicting, describing or saving a model before training."""


#: Chance of taking in any feature that has nothing to do with the rating; how many serve if no feature passes.
SELECTION_ERROR, FALLBACK_FEATURES = 0.05, 50


def select_features(rows: DataFrame, labels: list[str]) -> UnivariateFeatureSelectorModel:
    """Keep the features that rise or fall with the rating by an F-test on the training ``rows``.

    Hundreds of term weights say nothing about a rating, and a forest that draws
    its splits from all of them hardly sees those that do.  The test sees ratings as steps of
    the scale: a test of unordered classes takes any rare term for a sign of a rare rating.
    """
    steps = F.array(*(F.lit(float(RATING_SCALE.index(x))) for x in labels))
    rows = rows.withColumn("step", steps[F.col("label_index").cast("int")])
    selector = UnivariateFeatureSelector(featuresCol="features", outputCol="selected", labelCol="step",
                                         selectionMode="fwe").setFeatureType("continuous").setLabelType("continuous")
    found = selector.setSelectionThreshold(SELECTION_ERROR).fit(rows)
    if not found.selectedFeatures:
        found = selector.setSelectionMode("numTopFeatures").setSelectionThreshold(FALLBACK_FEATURES).fit(rows)
    return found


def _fit(model_type: str, params: dict, rows: DataFrame, n_classes: int) -> Forest | BoostedTrees:
    return (Forest if model_type == "random_forest" else BoostedTrees).fit(rows, n_classes, params)


#: Training rows per task, about, up to so many tasks; further ones take more.  Every task of a forest
#: sends statistics of all large nodes, however few of its rows reach them.
TRAINING_ROWS, SMALL_TASKS, MORE_ROWS = 1000, 16, 20_000


def training_partitions(rows: int) -> int:
    """Partitions for so many training rows."""
    return 1 + min(rows // TRAINING_ROWS, SMALL_TASKS + rows // MORE_ROWS)


def _stable_order(rows: DataFrame) -> DataFrame:
    """Rows in a layout that does not depend on shuffle timing.

    Sums over rows and the shards of boosted trees follow partition and position,
    so the same seed only gives the same model when the rows arrive in the same
    partitions and order: hash-partition by company, then sort inside each
    partition.  The number of partitions follows the number of rows alone, so
    the same rows give the same model on any cluster.
    """
    return rows.repartition(training_partitions(rows.count()), "company_id").sortWithinPartitions("company_id")


def _index_labels(df: DataFrame, labels: list[str]) -> DataFrame:
    arr = F.array(*[F.lit(x) for x in labels])
    return df.withColumn("label_index", (F.array_position(arr, F.col("label")) - 1).cast("double"))


class RatingModel:
    """A rating classifier over :class:`CompanyFeatures`.

    ``train`` fits feature state and the model on the training rows; the
    other methods fail with :class:`NotTrainedError` until then.
    """

    def __init__(self, features: CompanyFeatures, model_type: str = "random_forest",
                 params: dict | None = None):
        model_type = MODEL_TYPE_ALIASES.get(model_type, model_type)
        if model_type not in MODEL_TYPES:
            raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")
        self.features = features
        self.model_type = model_type
        defaults = FOREST_DEFAULTS if model_type == "random_forest" else BOOSTED_DEFAULTS
        self.params = {**defaults, **(params or {})}
        self.state: FeatureState | None = None
        self.labels: list[str] = []
        self.selector: UnivariateFeatureSelectorModel | None = None
        self.model = None
        self.importances: list[float] = []
        self.prepared: DataFrame | None = None

    # ------------------------------------------------------------ training
    def _require(self) -> None:
        if self.model is None or self.state is None:
            raise NotTrainedError("the rating model has not been trained")

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Feature vectors (and ``label_index`` when rows carry ``label``) for ``rows``.

        Rows that already carry ``features`` (from :meth:`prepare`) are reused
        as they are.
        """
        self._require_state()
        out = rows if "features" in rows.columns else self.features.transform(self.state, rows)
        if "label" in rows.columns and "label_index" not in rows.columns:
            out = _index_labels(out, self.labels)
        return out

    def _require_state(self) -> None:
        if self.state is None:
            raise NotTrainedError("feature state has not been fitted")

    def fit_features(self, train_rows: DataFrame) -> None:
        """Fit feature state and the list of classes on labelled training rows
        (``company_id, label, label_date``)."""
        self.state = self.features.fit(train_rows)
        self.labels = sorted(r["label"] for r in train_rows.select("label").distinct().collect())

    def fit_classifier(self, rows: DataFrame) -> None:
        """Train on prepared rows (``company_id, features, label_index``)."""
        data = _stable_order(rows.select("company_id", "features", "label_index")).persist()
        try:
            self.selector = select_features(data, self.labels)
            self.model = _fit(self.model_type, self.params, self.selector.transform(data), len(self.labels))
            found = self.model.importances()
            self.importances = [0.0] * len(data.first()["features"])
            for place, value in zip(self.selector.selectedFeatures, found, strict=True):
                self.importances[place] = float(value)
        finally:
            data.unpersist()

    def train(self, train_rows: DataFrame, all_rows: DataFrame | None = None) -> "RatingModel":
        """Fit feature state and the classifier on labelled training rows.

        With ``all_rows`` (a superset carrying ``split``), features of every
        row are built once with the fitted state and kept in :attr:`prepared`
        for later scoring; training reads its rows from there.
        """
        self.fit_features(train_rows)
        if all_rows is not None:
            self.prepared = self.prepare(all_rows).persist()
            self.fit_classifier(self.prepared.filter(F.col("split") == "train"))
        else:
            self.fit_classifier(self.prepare(train_rows))
        return self

    def feature_names(self) -> list[str]:
        self._require_state()
        return self.state.feature_names()

    # ------------------------------------------------------------ scoring
    def _scored(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(self.selector.transform(self.prepare(rows))).drop("selected")

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` columns plus ``predicted_rating`` (always a training label)."""
        self._require()
        scored = self._scored(rows)
        arr = F.array(*[F.lit(x) for x in self.labels])
        return scored.withColumn("predicted_rating",
                                 F.element_at(arr, F.col("prediction").cast("int") + 1))

    def class_probabilities(self) -> Column:
        """Probabilities in the order of :attr:`labels`, as a column over scored rows."""
        if self.model_type == "random_forest":
            return F.col("probability")
        raw = F.col("rawPrediction")
        top = F.array_max(raw)
        exps = F.transform(raw, lambda x: F.exp(x - top))
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        return F.transform(exps, lambda x: x / total)

    def predict_probabilities(self, rows: DataFrame) -> DataFrame:
        """``company_id, rating, probability``: one row per company and training label."""
        self._require()
        scored = self._scored(rows)
        probs = self.class_probabilities()
        arr = F.array(*[F.lit(x) for x in self.labels])
        return scored.select("company_id", F.posexplode(probs).alias("_i", "probability")) \
            .select("company_id", F.element_at(arr, F.col("_i") + 1).alias("rating"), "probability")

    def split_accuracy(self, rows: DataFrame, splits: tuple[str, ...] = ("train", "validation"),
                       ) -> DataFrame:
        """Per split: companies, accuracy and the share of the most frequent training label."""
        self._require()
        train_rows = rows.filter(F.col("split") == "train")
        top = (train_rows.groupBy("label").count()
               .orderBy(F.desc("count"), F.asc("label")).first())
        majority = top["label"] if top else None
        scored = self.predict(rows.filter(F.col("split").isin(*splits)))
        return scored.groupBy("split").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("predicted_rating") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_accuracy"))

    # ------------------------------------------------------------ describing
    def top_features(self, n: int | None = None) -> DataFrame:
        """``rank, feature, importance`` largest first, ties by name; optionally the top n."""
        self._require()
        spark = SparkSession.getActiveSession()
        pairs = sorted(zip(self.feature_names(), self.importances), key=lambda p: (-p[1], p[0]))
        if n is not None:
            pairs = pairs[:n]
        rows = [(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)]
        return spark.createDataFrame(rows, "rank int, feature string, importance double")

    def summary(self) -> DataFrame:
        """One row: model type, feature count and names, parameters and top ten features."""
        self._require()
        spark = SparkSession.getActiveSession()
        names = self.feature_names()
        top = sorted(zip(names, self.importances), key=lambda p: (-p[1], p[0]))[:10]
        params = {k: str(v) for k, v in sorted(self.params.items())}
        schema = ("model_type string, n_features int, feature_names array<string>, "
                  "params map<string,string>, "
                  "top_features array<struct<feature:string,importance:double>>")
        return spark.createDataFrame(
            [(self.model_type, len(names), names, params, [(f, float(v)) for f, v in top])], schema)

    # ------------------------------------------------------------ persistence
    def save(self, path: str) -> str:
        """Write model, feature state and metadata under ``path`` (any Hadoop path).

        ``path`` must not exist yet: a saved model is never replaced.
        """
        self._require()
        spark = SparkSession.getActiveSession()
        self.selector.write().save(f"{path}/selector")
        self.model.save(f"{path}/model")
        meta = {"model_type": self.model_type, "params": self.params, "labels": self.labels,
                "feature_names": self.feature_names(), "importances": self.importances,
                "state": json.loads(self.state.to_json())}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(f"{path}/metadata")
        return path

    @classmethod
    def load(cls, path: str, features: CompanyFeatures) -> "RatingModel":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        out = cls(features, meta["model_type"], meta["params"])
        out.labels = meta["labels"]
        out.importances = meta["importances"]
        out.state = FeatureState(**meta["state"])
        out.selector = UnivariateFeatureSelectorModel.load(f"{path}/selector")
        if meta["model_type"] == "random_forest":
            out.model = Forest.load(f"{path}/model", len(out.labels))
        else:
            out.model = BoostedTrees.load(f"{path}/model", len(out.selector.selectedFeatures))
        if out.feature_names() != meta["feature_names"]:
            raise ValueError("saved feature names do not match the feature state")
        return out


def draw_trials(n_trials: int, seed: int = 42, model_type: str = "random_forest") -> list[dict]:
    """Seeded parameter draws within the tuning ranges."""
    rng = random.Random(seed)
    draw = lambda low, high: rng.randint(low, high) if isinstance(low, int) else rng.uniform(low, high)
    return [{k: draw(*ends) for k, ends in TUNING_RANGES[model_type].items()} for _ in range(n_trials)]


def tune_model(features: CompanyFeatures, labelled: DataFrame, n_trials: int = 100, seed: int = 42,
               parallelism: int | None = None, model_type: str = "random_forest") -> tuple[DataFrame, RatingModel]:
    """Search a model's parameters by validation accuracy, then refit the best on train.

    Features are built once, with state fitted on the training split, and serve
    all trials and the refit.  ``parallelism`` trials run at a time; unless given,
    as many as it takes to give every core a task of a trial.
    Returns the trial table and the refitted model, whose ``prepared`` rows stay cached.
    """
    if labelled.filter(F.col("split") == "validation").isEmpty():
        raise ValueError("tuning needs a validation split")
    spark = labelled.sparkSession
    chosen = RatingModel(features, model_type, {"seed": seed})
    chosen.fit_features(labelled.filter(F.col("split") == "train"))
    chosen.prepared = chosen.prepare(labelled).persist()
    train_rows = chosen.prepared.filter(F.col("split") == "train")
    ordered = _stable_order(train_rows.select("company_id", "features", "label_index"))
    selector = select_features(ordered, chosen.labels)
    train_data = selector.transform(ordered).drop("features").persist()
    validation = selector.transform(chosen.prepared.filter(F.col("split") == "validation")).select(
        "company_id", "selected", "label_index").persist()
    trials = draw_trials(n_trials, seed, chosen.model_type)
    if parallelism is None:
        parallelism = max(1, spark.sparkContext.defaultParallelism // shard_count(train_data.count()))
    forest_accuracy, release = (search(train_data, validation, len(chosen.labels)) if chosen.model_type == "random_forest"
                                else (None, lambda: None))

    def run(trial: dict) -> float:
        if forest_accuracy:
            return forest_accuracy({**chosen.params, **trial})
        scored = _fit(chosen.model_type, {**chosen.params, **trial}, train_data, len(chosen.labels)).transform(validation)
        # A label that training lacks has no index and counts as missed.
        hit = F.coalesce(F.col("prediction") == F.col("label_index"), F.lit(False))
        return scored.agg(F.avg(hit.cast("double"))).first()[0]

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            scores = list(pool.map(run, trials))
    finally:
        release()
        train_data.unpersist()
        validation.unpersist()
    best = max(range(len(trials)), key=lambda i: (scores[i], -i))
    rows = [(i + 1, *t.values(), float(scores[i]), i == best) for i, t in enumerate(trials)]
    drawn = ", ".join(f"{k} {'int' if isinstance(low, int) else 'double'}" for k, (low, _) in TUNING_RANGES[chosen.model_type].items())
    table = spark.createDataFrame(rows, f"trial int, {drawn}, validation_accuracy double, chosen boolean")
    chosen.params |= trials[best]
    chosen.fit_classifier(train_rows)
    return table, chosen
