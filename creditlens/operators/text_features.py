"""TF-IDF over one document per company, fitted and applied as Spark jobs.

The articles of a company are counted together by one task, those of a company with
very many by several, so few counts are shuffled and no company is built into one
giant string.  The fitted vocabulary is bounded by ``max_features``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import STOP_WORDS, tokens
from ..session import ship_package
from .combine import distinct_articles

MAX_FEATURES = 1000
#: Articles of a company, about, that one task counts; counts that a task holds before it passes them on.
TASK_ARTICLES, HELD_COUNTS = 10_000, 500_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by company and run of ASCII word characters and any others; a pair may come more than once."""
    find = re.compile(r"[0-9A-Za-z_\x80-\U0010ffff]{2,}").findall
    found: defaultdict[str | None, Counter] = defaultdict(Counter)

    def counts() -> pa.RecordBatch:
        companies = chain.from_iterable([company] * len(terms) for company, terms in found.items())
        columns = (companies, chain.from_iterable(found.values()), chain.from_iterable(t.values() for t in found.values()))
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
                                          ["company_id", "term", "count"])

    for batch in batches:
        for company, text in zip(*(batch.column(c).to_pylist() for c in ("company_id", "text")), strict=True):
            found[company].update(find(text.lower()))
        if sum(map(len, found.values())) > HELD_COUNTS:
            yield counts()
            found.clear()
    yield counts()


def term_counts(news: DataFrame, companies: DataFrame | None = None,
                stop_words: list[str] | None = None) -> DataFrame:
    """``company_id, term, count`` over each company's distinct articles.

    With ``companies`` given, only companies present there are counted.
    """
    stops = STOP_WORDS if stop_words is None else stop_words
    ship_package(news.sparkSession)
    large = (news.groupBy("company_id").agg(F.ceil(F.count(F.lit(1)) / TASK_ARTICLES).alias("parts"))
             .filter(F.col("parts") > 1))
    part = F.coalesce(F.pmod(F.xxhash64("article_id"), F.col("parts")), F.lit(0))
    arts = (news.select("article_id", "company_id", "text").join(F.broadcast(large), "company_id", "left")
            .select("article_id", "company_id", "text", part.alias("part")).repartition("company_id", "part"))
    counts = (distinct_articles(arts).filter(F.col("text").isNotNull()).select("company_id", "text")
              .mapInArrow(_count_words, "company_id string, term string, count long"))
    # What else parts terms, such as typographic quotes, is left to the one definition of a token.
    counts = counts.select("company_id", F.explode(tokens(F.col("term"))).alias("term"), "count")
    if stops:
        counts = counts.filter(~F.col("term").isin(*stops))
    counts = counts.groupBy("company_id", "term").agg(F.sum("count").alias("count"))
    if companies is not None:
        # Counts are joined, not texts: a company with a tenth of all news has few rows by now.
        ids = companies.select("company_id").dropDuplicates(["company_id"])
        counts = counts.join(ids, "company_id", "left_semi")
    return counts


def fit_vocabulary(counts: DataFrame, n_documents: int,
                   max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` most frequent terms with document frequency and IDF.

    Ties on total count go to the smaller term in code-point order;
    ``term_index`` numbers the kept terms in code-point order and
    ``idf = ln((1 + n) / (1 + doc_freq)) + 1``.
    """
    per_term = counts.groupBy("term").agg(F.sum("count").alias("total_count"),
                                          F.count(F.lit(1)).alias("doc_freq"))
    top = per_term.orderBy(F.desc("total_count"), F.asc("term")).limit(max_features)
    # At most max_features rows remain, so numbering them in one window is cheap.
    idx = F.row_number().over(Window.orderBy("term")) - 1
    idf = F.log((F.lit(1.0) + F.lit(float(n_documents))) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return top.select("term", idx.cast("int").alias("term_index"),
                      F.col("total_count").cast("bigint").alias("total_count"),
                      F.col("doc_freq").cast("bigint").alias("doc_freq"), idf.alias("idf"))


def tfidf_weights(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """L2-normalised TF-IDF weights in long form: ``company_id, term, term_index, weight``.

    Each company has at most one row per vocabulary term, so the per-company
    norm window is bounded by the vocabulary size.
    """
    vocab = F.broadcast(vocabulary.select("term", "term_index", "idf"))
    raw = counts.join(vocab, "term", "inner").withColumn("raw", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("company_id")))
    return raw.select("company_id", "term", "term_index", (F.col("raw") / norm).alias("weight")) \
        .filter(F.col("weight") != 0.0)
