"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stayline.session import checkpoint_root


def new_path(spark: SparkSession, name: str) -> str:
    """A new folder's path below ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps scan only the columns they need, and a lost executor costs no
    recomputation. Each call gets a folder of its own, so concurrent jobs never
    meet; the folders may be deleted once the job's result has been written.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
