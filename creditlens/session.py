"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "creditlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting handles a hot issuer on sort-merge joins.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster has to name a shared folder there.  Only a local master, whose
    tasks all see this machine's disk, gets a fresh temporary folder instead.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or \
            spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    import tempfile
    local = tempfile.mkdtemp(prefix="creditlens-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path.

    Any other failure to read it is an error: taking it for a missing table
    would lose what the table holds.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_SHIPPED: set = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor's Python workers.

    Jobs with pandas UDFs or ``mapInPandas`` call this before planning; the
    package is zipped once per Spark context and distributed with
    ``addPyFile`` (what ``--py-files`` does at submit time).
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIPPING:  # models train in several threads
        if key in _SHIPPED:
            return
        import shutil
        import tempfile
        package_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="creditlens-pkg-")
        archive = shutil.make_archive(os.path.join(staging, "creditlens"), "zip",
                                      root_dir=os.path.dirname(package_dir),
                                      base_dir=os.path.basename(package_dir))
        sc.addPyFile(archive)
        _SHIPPED.add(key)


def checkpointed(df):
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where one expensive intermediate (such as tokenised news) feeds
    several branches of a job: it is computed once, survives executor loss,
    and every branch reads the saved copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
