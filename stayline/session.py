"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for. AQE re-plans joins and coalesces small
# shuffle partitions at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoints go once no DataFrame refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "stayline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's defaults.

    On a cluster leave ``master`` unset so the launcher decides; the
    checkpoint folder must then be a shared path (``spark.checkpoint.dir``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so a lost
    executor never takes written results with it. Raises when it is unset:
    a machine-local default would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` and MLlib use the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for what jobs write about one folder of input tables.

    It is named after the folder's path, so it stays when files arrive. Jobs
    that replace their output on every run, and streams that go on where they
    stopped, write here.
    """
    norm = os.path.abspath(tables_dir.rstrip("/")) if "://" not in tables_dir else tables_dir.rstrip("/")
    tag = os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]
    return "/".join([checkpoint_root(spark), "stayline", tag, *parts])


def file_versions(spark: SparkSession, *paths: str) -> DataFrame:
    """``(path, length, modificationTime)`` of all files below ``paths``.

    Spark lists the files; their contents are not read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
            .select("path", "length", "modificationTime"))


def saved_dir(spark: SparkSession, tables_dir: str, name: str, *tables: str) -> str:
    """Folder for models and tables that later jobs reuse while ``tables`` stay as they are.

    A changed, added or removed file of one of the tables leads to another folder, so
    nothing built from old rows is reused. Call it once per job: it runs a small one.
    """
    files = file_versions(spark, *[f"{tables_dir.rstrip('/')}/{table}.parquet" for table in tables])
    count, digest = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return work_dir(spark, tables_dir, name, f"{count}-{(digest or 0) & (1 << 64) - 1:016x}")


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for derived tables that a job reads several times: later stages scan
    the written rows instead of recomputing them, and a lost executor does not
    force that recomputation either. Select the needed columns first, since
    all are written and read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
