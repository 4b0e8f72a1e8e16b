"""Stream sources, and tables that streaming queries keep current.

A query holds its keyed state on disk and, per micro-batch, writes only the rows
that the batch changed, below that batch's number. The newest row of each key
is the current one. A batch that is replayed after a failure finds the state as
it was before, and overwrites what its first attempt wrote, so nothing is lost
or counted twice. Over all batches a table gets no more rows than its source.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import file_versions, work_dir
from ..sources.sinks import path_exists

BATCH = "_batch"

#: State grows with the keys and lies on disk. There is a store for every shuffle
#: partition; none reserves space before its first row.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files with a declared schema.

    ``path`` is a folder that receives files, or a single Parquet file, which
    is matched through a one-file glob below its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        folder, name = os.path.split(path.rstrip("/"))
        pattern = f"{folder}/{name[:-1]}[{name[-1]}]"
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(path)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def instant(column: str) -> Column:
    """A time without a zone as a point in time, which watermarks need. No zone's
    clock changes come in: equal spans stay equal."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col(column)))


def wall_time(column: str) -> Column:
    """The time without a zone that :func:`instant` was given."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(column), _epoch())


def stream_dir(spark: SparkSession, tables_dir: str, name: str, source: str) -> str:
    """Folder for the progress, state and output of one stream.

    It stays the same when files arrive, so a run reads only those that are new to it. A
    stream cannot take back what it has read: once one of these files has been replaced,
    the stream starts anew in another folder. Deleting files that were read changes nothing.
    """
    base, number = work_dir(spark, tables_dir, "streaming", name), 0
    while path_exists(spark, f"{base}/{number + 1}"):
        number += 1
    files = file_versions(spark, source)
    if path_exists(spark, f"{base}/{number}/files/_SUCCESS"):
        known = spark.read.parquet(f"{base}/{number}/files")
        same = [F.col(f"new.{c}") == F.col(f"known.{c}") for c in ("length", "modificationTime")]
        if not files.alias("new").join(known.alias("known"), "path").where(~(same[0] & same[1])).isEmpty():
            number += 1
    files.write.mode("overwrite").parquet(f"{base}/{number}/files")
    return f"{base}/{number}"


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_changes(rows: DataFrame, table: str, checkpoint: str, output_mode: str = "update") -> DataFrame:
    """Process everything that has arrived, then stop, and return all rows
    written so far with the number of their batch in ``_batch``.

    Mode ``update`` writes a key's new row whenever it changes, ``append`` writes
    each row once. Offsets and state live in ``checkpoint``; a later run resumes
    after the last committed batch.
    """
    spark = rows.sparkSession

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH}={number}")

    with _state_on_disk(spark):
        (rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    schema = T.StructType([*rows.schema.fields, T.StructField(BATCH, T.LongType())])
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)  # nothing has arrived yet
    return spark.read.schema(schema).parquet(table)


def newest_rows(changes: DataFrame, *keys: str) -> DataFrame:
    """The current row of each key."""
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]))
