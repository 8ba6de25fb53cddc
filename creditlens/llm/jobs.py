"""Ready-to-run corpus jobs: each takes a session and the folder of the source tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.alignment import align_tokens, read_tokenizers, with_link_counts
from creditlens.llm.decontamination import find_leaks
from creditlens.llm.licenses import scan_licenses
from creditlens.llm.mixing import mix_sources
from creditlens.llm.near_duplicates import near_duplicate_groups
from creditlens.llm.quality import fit_quality_rules, text_statistics, with_rule_number
from creditlens.llm.repeats import remove_repeats
from creditlens.llm.sharding import balanced_shards
from creditlens.llm.token_counts import count_tokens, read_vocabulary
from creditlens.llm.toxicity import ClassifierChain, fit_chain, with_toxicity
from creditlens.llm.warc import read_archives, write_archives
from creditlens.session import checkpointed

#: Blanks between words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
#: A document is rejected as toxic above this probability.
TOXIC = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by weight."""
    return mix_sources(table(spark, folder, "documents")).drop("source")


def beside_own_columns(docs: DataFrame, added: Sequence[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after a ``stage`` that adds columns, without losing own columns that have their names.

    These columns keep their names and values; what the stage adds under a taken
    name is called ``new_...``.
    """
    taken = {c.lower() for c in docs.columns}
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in {a.lower() for a in added}}
    renamed = {}
    for name in added:
        free = name
        while free.lower() in taken:
            free = f"new_{free}"
        renamed[name] = free
    out = stage(docs.withColumnsRenamed(own)).withColumnsRenamed({a: b for a, b in renamed.items() if a != b})
    return out.withColumnsRenamed({b: a for a, b in own.items()}).select(*docs.columns, *renamed.values())


def corpus_chain(docs: DataFrame, spark: SparkSession, folder: str) -> ClassifierChain:
    """The chain over both judgements in ``labels``: poor writing first, then toxicity."""
    labels = table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return fit_chain(docs, labels, ["low_quality", "toxic"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each category for every document, and whether it is rejected as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (with_toxicity(docs, corpus_chain(docs, spark, folder)).drop("text")
            .withColumn("toxic", F.col("p_toxic") > TOXIC))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, those removed as repeats of earlier documents, and a digest of the rest."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "), "^ | $", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, one row per record."""
    found = read_archives(write_archives(table(spark, folder, "pages"))).where("problem is null")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether it is kept.

    Documents fail the base check with fewer than 50 words, or if more than half
    of them repeat; the others are judged by rules learned from ``labels``.
    """
    statistics = checkpointed(text_statistics(table(spark, folder, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = statistics.withColumn("base_failed", failed)
    rules = fit_quality_rules(judged.where("not base_failed"), table(spark, folder, "labels"))
    return with_rule_number(judged, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return count_tokens(table(spark, folder, "documents"), read_vocabulary())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; documents of equal text share one where its size allows."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("same_text"))
    return balanced_shards(docs, ["same_text"]).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in each document, with a digest of the groups."""
    files = read_tokenizers()
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(table(spark, folder, "documents"), files)
    return with_link_counts(aligned.withColumn("groups_sha256", groups).drop("groups"), files)
