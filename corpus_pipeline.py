"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents.

Each stage takes the documents that the stage before it kept.  Its result is
written as Parquet to the shared checkpoint folder and read again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import drop_leaking_documents
from creditlens.llm.jobs import TOXIC, beside_own_columns, corpus_chain, table
from creditlens.llm.mixing import with_mix
from creditlens.llm.near_duplicates import keep_one_of_each_group
from creditlens.llm.repeats import remove_repeats
from creditlens.llm.toxicity import with_toxicity
from creditlens.session import fresh_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject."""
    chain = corpus_chain(docs, spark, folder)
    added = [f"p_{c}" for c in chain.categories]
    return beside_own_columns(
        docs, added, lambda rows: with_toxicity(rows, chain).where(F.col("p_toxic") <= TOXIC)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; ``n_chars`` follows the text."""
    cut = beside_own_columns(docs, ["n_words", "n_removed"], remove_repeats)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking_documents(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of words taken from each."""
    return beside_own_columns(docs, ["size", "source_size", "target", "taken"], with_mix)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
