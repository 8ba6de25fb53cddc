"""Company-level features for the rating model, fitted on the training split only.

One row per company: its newest quarter's prepared metrics, calendar and
cyclical parts of that date, days since the previous quarter, category codes,
rating history from before its label date (including the prior rating's
scale index) and an L2-normalised TF-IDF vector of its news.

Fitted state is bounded: per-column means and deviations, category lists and
a vocabulary of at most ``max_features`` terms.  The TF-IDF vector is built
from counts per (company, term), so a company owning a large share of the news
is never turned into one giant token list.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_columns, cyclical_columns
from ..functions.scale import scale_index
from ..functions.text import STOP_WORDS
from ..operators import metrics as M
from ..operators.categories import CATEGORY_COLUMNS, apply_categories, encode_categories, fit_categories
from ..operators.history import history_before, latest_rating
from ..operators.split import assign_splits
from ..operators.text_features import fit_vocabulary, term_counts
from ..session import ship_package

DATE_COLUMNS = ["year", "month", "quarter", "dayofweek", "month_sin", "month_cos", "day_sin",
                "day_cos", "days_since_update"]
HISTORY_FEATURES = ["rating_updates", "unique_ratings", "rating_history_days",
                    "rating_change_frequency", "prior_rating_index"]
#: Features whose 0 is a value of its own, such as AAA or Monday; a missing one gets -1.
ZERO_HAS_MEANING = ["year", "month", "quarter", "dayofweek", "days_since_update", "prior_rating_index",
                    *[f"{c}_code" for c in CATEGORY_COLUMNS]]


def labelled_companies(companies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``company_id, label, label_date`` for each profiled company with an on-scale
    rating: its latest such rating (greatest date, then action id) and that date."""
    ids = companies.select("company_id").dropDuplicates(["company_id"])
    latest = latest_rating(ratings, only_on_scale=True).select(
        "company_id", F.col("rating").alias("label"), F.col("date").alias("label_date"))
    return ids.join(latest, "company_id", "inner")


def training_labels(companies: DataFrame, ratings: DataFrame, seed: int = 42,
                    train: float = 0.8, validation: float = 0.1) -> DataFrame:
    """``company_id, label, label_date, split``: :func:`labelled_companies` with a
    seeded exact-size split."""
    labelled = labelled_companies(companies, ratings)
    splits = assign_splits(labelled, "company_id", seed, train, validation)
    return labelled.join(splits, "company_id")


def newest_metrics(metrics: DataFrame) -> DataFrame:
    """Each company's newest quarter after ratios, clearing and forward fill, with
    its date features.  No whole-table statistics are involved yet."""
    series = M.fill_series(metrics)
    days = M.days_since_update(metrics).select("company_id", "date", "days_since_update")
    series = series.join(days, ["company_id", "date"], "left")
    cols = ["date", *M.PREPARED_COLUMNS, "days_since_update"]
    newest = series.groupBy("company_id").agg(F.max_by(F.struct(*cols), F.col("date")).alias("_n"))
    out = newest.select("company_id", *[F.col(f"_n.{c}").alias(c) for c in cols])
    out = out.withColumns(calendar_columns(F.col("date")))
    return out.withColumns(cyclical_columns(F.col("date")))


def company_history(rows: DataFrame, ratings: DataFrame, as_of: str = "label_date") -> DataFrame:
    """Rating history of each company from actions dated strictly before ``as_of``."""
    pts = rows.select("company_id", F.col(as_of).alias("as_of"))
    hist = history_before(pts, ratings, "as_of")
    return hist.withColumn("prior_rating_index", scale_index(F.col("prior_rating"))) \
        .select("company_id", "as_of", *HISTORY_FEATURES[:4], "prior_rating_index")


def company_scalar_features(companies: DataFrame, metrics: DataFrame,
                            ratings: DataFrame) -> DataFrame:
    """The numeric model input of each labelled company, with statistics and
    category codes taken over the whole tables.

    The metrics are prepared once as one per-company series (ratios, clearing,
    forward fill and days since the previous quarter share one window); the
    newest quarter of each company is then picked with ``max_by``.
    """
    labels = labelled_companies(companies, ratings)
    series = M.fill_series(metrics)
    order = Window.partitionBy("company_id").orderBy("date")
    series = series.withColumn("days_since_update", F.datediff("date", F.lag("date").over(order)))
    stats = M.column_stats(series, M.PREPARED_COLUMNS)
    prepared = series.withColumns(M.zscore_exprs(stats, M.PREPARED_COLUMNS)) \
        .withColumns(calendar_columns(F.col("date")))
    kept = ["date", *M.PREPARED_COLUMNS, "year", "month", "quarter", "dayofweek",
            "days_since_update"]
    newest = prepared.groupBy("company_id").agg(
        F.max_by(F.struct(*kept), F.col("date")).alias("_n")).select("company_id", "_n.*")
    codes = encode_categories(companies)
    hist = history_before(labels.select("company_id", "label_date"), ratings, "label_date")
    out = (labels.join(newest, "company_id", "left")
           .join(codes, "company_id", "left")
           .join(hist, ["company_id", "label_date"], "left"))
    return out.select("company_id", "label", "date", *M.PREPARED_COLUMNS,
                      *[f"{c}_code" for c in CATEGORY_COLUMNS],
                      "year", "month", "quarter", "dayofweek", "days_since_update",
                      "rating_updates", "unique_ratings", "rating_history_days",
                      "rating_change_frequency")


@dataclass
class FeatureState:
    """Everything fitted on the training split; small enough to keep as JSON.

    :meth:`RatingModel.save` stores it with the model through Spark, so it
    lands wherever the model path points (any Hadoop file system).
    """
    stats: dict = field(default_factory=dict)
    categories: dict = field(default_factory=dict)
    vocabulary: list = field(default_factory=list)
    idf: list = field(default_factory=list)
    max_features: int = 1000
    stop_words: list = field(default_factory=lambda: list(STOP_WORDS))

    def feature_names(self) -> list[str]:
        return (list(M.PREPARED_COLUMNS) + DATE_COLUMNS
                + [f"{c}_code" for c in CATEGORY_COLUMNS] + HISTORY_FEATURES
                + [f"text_feature_{i}" for i in range(len(self.vocabulary))])

    def input_names(self) -> list[str]:
        """Feature names that mean the same under any fitted state: a text feature goes by its term."""
        named = self.feature_names()
        return named[:len(named) - len(self.vocabulary)] + [f"term:{t}" for t in self.vocabulary]

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls(**json.loads(text))


class CompanyFeatures:
    """Fit feature state on training companies and turn company rows into vectors.

    ``rows`` passed to :meth:`fit` and :meth:`transform` carry ``company_id``
    and ``label_date`` (the cut-off for rating history); the source tables
    are given once at construction.
    """

    def __init__(self, companies: DataFrame, metrics: DataFrame, ratings: DataFrame,
                 news: DataFrame, max_features: int = 1000, stop_words: list[str] | None = None):
        self.companies = companies.dropDuplicates(["company_id"])
        self.metrics = metrics
        self.ratings = ratings
        self.news = news
        self.max_features = max_features
        self.stop_words = list(STOP_WORDS) if stop_words is None else list(stop_words)
        self._newest_rows: DataFrame | None = None
        self._counts: dict = {}

    @property
    def _newest(self) -> DataFrame:
        """Each company's newest prepared quarter, computed once and kept (one row per company)."""
        if self._newest_rows is None:
            self._newest_rows = newest_metrics(self.metrics).persist()
        return self._newest_rows

    def _term_counts(self, stop_words: list[str]) -> DataFrame:
        """Per (company, term) counts over every profiled company, computed once per
        stop list and kept; far smaller than the article text they come from."""
        key = tuple(stop_words)
        if key not in self._counts:
            self._counts[key] = term_counts(self.news, self.companies, stop_words).persist()
        return self._counts[key]

    def unpersist(self) -> None:
        """Release the kept per-company tables."""
        if self._newest_rows is not None:
            self._newest_rows.unpersist()
            self._newest_rows = None
        for df in self._counts.values():
            df.unpersist()
        self._counts = {}

    # -- fitting
    def fit(self, train_rows: DataFrame) -> FeatureState:
        ids = train_rows.select("company_id").dropDuplicates(["company_id"])
        newest = self._newest.join(ids, "company_id", "left_semi")
        stats = M.column_stats(newest, M.PREPARED_COLUMNS)
        comp = self.companies.join(ids, "company_id", "left_semi")
        categories = fit_categories(comp, CATEGORY_COLUMNS)
        n_docs = ids.count()
        counts = self._term_counts(self.stop_words).join(ids, "company_id", "left_semi")
        vocab_rows = fit_vocabulary(counts, n_docs, self.max_features).orderBy("term_index").collect()
        return FeatureState(stats=stats, categories=categories,
                            vocabulary=[r["term"] for r in vocab_rows],
                            idf=[float(r["idf"]) for r in vocab_rows],
                            max_features=self.max_features, stop_words=self.stop_words)

    # -- applying
    def _text_vectors(self, state: FeatureState, ids: DataFrame) -> DataFrame:
        """``company_id, tfidf``: each company's L2-normalised TF-IDF vector.

        Built from the same per-(company, term) counts as the long-form job,
        limited to the fitted vocabulary (at most ``max_features`` entries
        per company).
        """
        ship_package(ids.sparkSession)
        vocab = ids.sparkSession.createDataFrame(
            [(t, i, float(v)) for i, (t, v) in enumerate(zip(state.vocabulary, state.idf))],
            "term string, term_index int, idf double")
        counts = self._term_counts(state.stop_words).join(ids, "company_id", "left_semi")
        entry = F.struct("term_index", (F.col("count") * F.col("idf")).alias("weight"))
        per_company = (counts.join(F.broadcast(vocab), "term").groupBy("company_id")
                       .agg(F.collect_list(entry).alias("_w")))
        size = len(state.vocabulary)

        @F.udf(VectorUDT())
        def unit_vector(places, weights):
            order = np.argsort(places)
            values = np.array(weights)[order]
            return SparseVector(size, np.array(places)[order], values / np.sqrt(values @ values))

        return per_company.select("company_id", unit_vector("_w.term_index", "_w.weight").alias("tfidf"))

    def transform(self, state: FeatureState, rows: DataFrame, unseen: str = "keep") -> DataFrame:
        """``rows`` plus ``features`` (assembled vector).

        NULL inputs become 0, the mean of a standardised metric, or -1 where 0 has a meaning.
        """
        ids = rows.select("company_id").dropDuplicates(["company_id"])
        newest = self._newest.join(ids, "company_id", "left_semi")
        newest = newest.withColumns(M.zscore_exprs(state.stats, M.PREPARED_COLUMNS))
        comp = self.companies.join(ids, "company_id", "left_semi").select("company_id",
                                                                          *CATEGORY_COLUMNS)
        codes = apply_categories(comp, state.categories, unseen=unseen).select(
            "company_id", *[f"{c}_code" for c in CATEGORY_COLUMNS])
        hist = company_history(rows, self.ratings)
        out = (rows.join(newest, "company_id", "left")
               .join(codes, "company_id", "left")
               .join(hist.withColumnRenamed("as_of", "label_date"), ["company_id", "label_date"],
                     "left"))
        scalar = list(M.PREPARED_COLUMNS) + DATE_COLUMNS + \
            [f"{c}_code" for c in CATEGORY_COLUMNS] + HISTORY_FEATURES
        out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0 if c in ZERO_HAS_MEANING else 0.0))
                               for c in scalar})
        inputs = list(scalar)
        if state.vocabulary:
            vecs = self._text_vectors(state, ids)
            out = out.join(vecs, "company_id", "left")
            out = out.withColumn("tfidf", F.when(F.col("tfidf").isNull(),
                                                 _zero_vector(len(state.vocabulary)))
                                 .otherwise(F.col("tfidf")))
            inputs.append("tfidf")
            # Without a known size, the assembler would run the whole job once just to look at a row.
            out = VectorSizeHint(inputCol="tfidf", size=len(state.vocabulary), handleInvalid="optimistic").transform(out)
            return VectorAssembler(inputCols=inputs, outputCol="features") \
                .transform(out).drop("tfidf")
        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        return assembler.transform(out)


def _zero_vector(size: int):
    """An all-zero vector of ``size`` for companies without news."""
    return array_to_vector(F.array_repeat(F.lit(0.0), size))


__all__ = ["labelled_companies", "training_labels", "company_scalar_features", "CompanyFeatures", "FeatureState",
           "newest_metrics"]
