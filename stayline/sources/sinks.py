"""Sinks: Parquet tables and saved model bundles.

Tables are written with ``mode("overwrite")`` so a rerun after a stop
replaces the earlier output instead of appending to it. A model bundle is a
folder holding the fitted ``PipelineModel`` (which keeps the ordered
feature list) and a one-row metrics table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_model(model: PipelineModel, metrics: DataFrame | None, path: str) -> str:
    """Store the fitted pipeline and, when given, its metrics beside it."""
    model.write().overwrite().save(f"{path}/pipeline")
    if metrics is not None:
        metrics.coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")


def load_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/metrics")


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature names, read from the fitted stage that takes them in."""
    for stage in model.stages:
        if stage.hasParam("inputCols"):
            return list(stage.getInputCols())
    raise ValueError("the saved pipeline has no list of features")


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a saved pipeline is present at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/pipeline/metadata")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
