"""Streaming jobs over a folder of source tables, run until the input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_folder
from ..sources import tables
from ..streaming import streams, upsert


#: Micro-batches that a table is read in, about; a batch has costs of its own, whatever it holds.
BATCHES = 8


def _is_single_file(files: list[str], path: str) -> bool:
    """True when ``path`` names one Parquet file rather than a folder of part files.

    Decided from Spark's own listing, so it works on any Hadoop file system.
    """
    name = "/" + path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith(name)


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    schema = tables.SCHEMAS[name]
    path = tables.table_path(base, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", -(-len(files) // BATCHES) or 1)
    if _is_single_file(files, path):
        # A single-file table: stream its folder, keeping only that file.
        parent, file_name = path.rstrip("/").rsplit("/", 1)
        raw = reader.option("pathGlobFilter", file_name).parquet(parent)
    else:
        raw = reader.parquet(path)
    return tables.bind_schema(raw, schema)


def stream_company_sentiment(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Read sentiment logits as a stream and maintain per-company sentiment features.

    State and progress live under ``folder`` (a fresh folder under the
    checkpoint folder by default); running again with the same folder
    resumes without double counting.
    """
    root = folder or fresh_folder(spark, "stream-company-sentiment")
    news = tables.read_table(spark, base, "news_articles")
    query = streams.start_company_sentiment(_stream(spark, base, "sentiment_logits"), news,
                                            f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return upsert.read_table(spark, f"{root}/table")


def stream_topic_classification(spark: SparkSession, base: str,
                                folder: str | None = None) -> DataFrame:
    """Read topic replies as a stream and upsert one classification per article."""
    root = folder or fresh_folder(spark, "stream-topics")
    query = streams.start_topic_classification(_stream(spark, base, "topic_replies"),
                                               f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return upsert.read_table(spark, f"{root}/table")
