"""Toxicity categories by a chain of linear classifiers.

Each category has a logistic model over hashed words and word beginnings.  The
models form a chain: a later one also sees the probabilities of the earlier
categories.  For training, these come from models that haven't seen the row
(out-of-fold), so that a later model learns how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.wordhash import ALPHANUMERIC, pieces
from creditlens.session import ship_package

#: Hashed features; a word counts as itself and by its first bytes.
FEATURES = 1 << 18
PREFIXES = (4, 6)
#: Labelled rows used for fitting, at most; a seeded hash of the id chooses them.
TRAINING_ROWS = 12_000
FOLDS = 3
#: Least G-test value of a feature: by chance, one feature in a million reaches it.
SIGNIFICANT = 24.0


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the distinct features of all of them, text by text, and where each text's begin."""
    for _, words in pieces(pc.utf8_lower(column), ALPHANUMERIC):
        hashes = [words.hashes()] + [words.range_hashes(words.start, np.minimum(words.end, words.start + n)) + np.uint64(n)
                                     for n in PREFIXES]
        buckets = (np.concatenate(hashes) >> np.uint64(46)).astype(np.int64)
        keys = np.sort(np.tile(words.text, len(hashes)) * FEATURES + buckets)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        yield keys % FEATURES, np.searchsorted(keys // FEATURES, np.arange(len(words.first)))


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float
    chained: np.ndarray

    def probability(self, features: np.ndarray, first: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``earlier`` has a column for each earlier category."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return _sigmoid(np.diff(sums[first]) + self.bias + earlier @ self.chained)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_features(features: np.ndarray, rows: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Mark the features that depend on the label beyond chance, by the G-test of their presence."""
    n, hits = len(label), label.sum()
    total = np.bincount(features, minlength=FEATURES).astype(float)
    among = np.bincount(features, label[rows], FEATURES)
    score = np.zeros(FEATURES)
    for seen, expected in ((among, total * hits / max(n, 1)), (total - among, total * (n - hits) / max(n, 1)),
                           (hits - among, (n - total) * hits / max(n, 1)),
                           (n - hits - total + among, (n - total) * (n - hits) / max(n, 1))):
        score += 2 * seen * np.log(np.maximum(seen, 1e-300) / np.maximum(expected, 1e-300))
    return score >= SIGNIFICANT


def fit(features: np.ndarray, first: np.ndarray, earlier: np.ndarray, label: np.ndarray, steps: int = 200,
        rate: float = 0.5, penalty: float = 1e-5) -> LinearModel:
    """Logistic regression on the telling features by gradient steps scaled per feature (Adagrad)."""
    rows = np.repeat(np.arange(len(label)), np.diff(first))
    telling = telling_features(features, rows, label)[features]
    features, rows = features[telling], rows[telling]
    first = np.searchsorted(rows, np.arange(len(label) + 1))
    model = LinearModel(np.zeros(FEATURES), 0.0, np.zeros(earlier.shape[1]))
    scale, own = np.full(FEATURES, 1e-8), np.full(1 + earlier.shape[1], 1e-8)
    for _ in range(steps):
        error = (model.probability(features, first, earlier) - label) / max(len(label), 1)
        slope = np.bincount(features, error[rows], FEATURES) + penalty * model.weights
        scale += slope ** 2
        model.weights -= rate * slope / np.sqrt(scale)
        slope = np.concatenate([[error.sum()], earlier.T @ error + penalty * model.chained])
        own += slope ** 2
        change = rate * slope / np.sqrt(own)
        model.bias -= change[0]
        model.chained -= change[1:]
    return model


def _part(features: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of some rows."""
    sizes = np.diff(first)[rows]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    return features[np.repeat(first[rows] - begin[:-1], sizes) + np.arange(begin[-1])], begin


@dataclass
class ClassifierChain:
    categories: list[str]
    models: list[LinearModel]

    @classmethod
    def fit(cls, categories: Sequence[str], features: np.ndarray, first: np.ndarray, labels: np.ndarray,
            fold: np.ndarray) -> ClassifierChain:
        """``labels`` has a column for each category; NaN marks an unknown label."""
        earlier = np.zeros((len(labels), 0))
        models = []
        for k in range(len(categories)):
            known = ~np.isnan(labels[:, k])

            def model(rows: np.ndarray, earlier=earlier, label=labels[:, k]) -> LinearModel:
                at = np.flatnonzero(rows)
                return fit(*_part(features, first, at), earlier[at], label[at])

            models.append(model(known))
            if k + 1 < len(categories):
                unseen = np.zeros(len(labels))
                for part in range(FOLDS):
                    at = np.flatnonzero(fold == part)
                    unseen[at] = model(known & (fold != part)).probability(*_part(features, first, at), earlier[at])
                earlier = np.column_stack([earlier, unseen])
        return cls(list(categories), models)

    def probabilities(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One row per text, one column per category."""
        found = np.zeros((len(first) - 1, 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(features, first, found)])
        return found


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
              text_col: str = "text", rows: int = TRAINING_ROWS) -> ClassifierChain:
    """Fit the chain on labelled documents, ``rows`` of them at most.

    ``labels`` has the id and a 0/1 column per category; null labels are left
    out, and of several rows for one id the greatest label counts.  Without
    labelled rows every probability is one half.
    """
    ship_package(docs.sparkSession)
    sample = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id"))
              .agg(*(F.max(F.col(c).cast("double")).alias(c) for c in categories))
              .orderBy(F.xxhash64(F.lit(7), "id"), "id").limit(rows))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f[a:b].astype(np.int32).tobytes() for f, first in text_features(batch.column(1))
                     for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]],
                                             ["id", "features", *categories])

    # At most ``rows`` small rows are broadcast, and as many come back with their features.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, features binary, " + ", ".join(f"`{c}` double" for c in categories)
    found = (texts.join(F.broadcast(sample), "id").select("id", "text", *categories).mapInArrow(read, schema)
             .withColumn("fold", F.pmod(F.xxhash64(F.lit(8), "id"), F.lit(FOLDS))).dropDuplicates(["id"]).toArrow().sort_by("id"))
    each = [np.frombuffer(x, np.int32) for x in found["features"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(x) for x in each], dtype=np.int64)]).astype(np.int64)
    features = np.concatenate(each).astype(np.int64) if each else np.zeros(0, np.int64)
    known = np.column_stack([found[c].to_numpy().astype(float) for c in categories])
    return ClassifierChain.fit(categories, features, first, known, found["fold"].to_numpy())


def with_toxicity(docs: DataFrame, chain: ClassifierChain, text_col: str = "text") -> DataFrame:
    """Add a column ``p_<category>`` with the probability of each category.

    All rows and columns stay; columns of these names are replaced.  Null and
    empty texts are scored by the models' biases alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = [f"p_{c}" for c in chain.categories]
    docs = docs.drop(*added)
    shared = spark.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.probabilities(*part)
                     for part in text_features(batch.column(batch.schema.get_field_index(text_col)))]
            table = np.concatenate([np.zeros((0, len(added))), *found])
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in table.T)],
                                             [*batch.schema.names, *added])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *(T.StructField(c, T.DoubleType()) for c in added)]))
