"""A keyed result table maintained by micro-batches without a table format.

Each micro-batch writes only its own rows, into a folder of its own,
``<table>/v=<batch>-<attempt id>``, and then appends one row naming that folder
to ``<table>/_versions``.  Readers take each key's row from the newest batch that
has one.  After :data:`BATCHES_BEFORE_MERGE` folders, a batch writes the whole
table instead, and readers start from there, so the bytes written follow the
changes and the folders to read stay few.

A batch replayed after a failure writes another folder with the same rows, so no
write replaces or deletes earlier output, and a half-written attempt is never
logged.  Folders older than the last whole table are no longer read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_if_present

#: Folders that readers combine before a batch writes the whole table again.
BATCHES_BEFORE_MERGE = 32

_LOG_SCHEMA = "batch_id long, path string, whole boolean, keys array<string>"


def _log_path(table: str) -> str:
    return f"{table}/_versions"


def live_folders(spark: SparkSession, table: str) -> list:
    """Log rows of the folders that make up the table, one per batch; empty before the first batch."""
    log = read_if_present(spark, _log_path(table), _LOG_SCHEMA)
    if log is None:
        return []
    start = log.where("whole").agg(F.max("batch_id").alias("start"))
    live = log.join(F.broadcast(start), F.col("start").isNull() | (F.col("batch_id") > F.col("start"))
                    | (F.col("whole") & (F.col("batch_id") == F.col("start"))))
    newest = F.max_by(F.struct("path", "keys"), "path").alias("folder")
    return live.groupBy("batch_id").agg(newest).select("batch_id", "folder.*").collect()


def _newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for each key."""
    return (rows.groupBy(*[F.col(key).alias(f"_key_{key}") for key in keys])
            .agg(F.max_by(F.struct(*rows.columns), "_batch").alias("_row")).select("_row.*"))


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The current contents of the keyed table (None before the first batch)."""
    live = live_folders(spark, table)
    if not live:
        return None
    rows = spark.read.parquet(*[folder["path"] for folder in live])
    return _newest_rows(rows, live[0]["keys"]).drop("_batch")


def upsert(batch: DataFrame, batch_id: int, table: str, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``batch`` and add new ones; ``batch`` has one row per key."""
    spark = batch.sparkSession
    live = [folder for folder in live_folders(spark, table) if folder["batch_id"] != batch_id]  # not a failed attempt's
    target = f"{table}/v={batch_id:012d}-{uuid.uuid4().hex}"
    rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
    whole = len(live) >= BATCHES_BEFORE_MERGE
    if whole:
        earlier = spark.read.parquet(*[folder["path"] for folder in live])
        rows = _newest_rows(earlier.unionByName(rows), keys)
    rows.write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(int(batch_id), target, whole, keys)], _LOG_SCHEMA) \
        .write.mode("append").parquet(_log_path(table))
