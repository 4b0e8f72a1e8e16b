"""Exact deduplication with durable keyed state.

A streaming query reads the digests of arriving texts and keeps one state row
per digest in RocksDB, without expiry: how many texts had it, which document
stays, and the file that holds its content. The state and its progress lie in
the shared folder, so a batch that failed is replayed from there.

Equal digests are not taken on trust. All texts of a digest that occurs more
than once are compared in full; should two texts share a digest, they are
grouped by the text itself.

Null texts count as empty. Of equal texts the one with the largest ``doc_id``
stays. Rows that repeat both id and text all name themselves as the row that
stays. Everything on the executors is DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.session import checkpoint_root

#: State lies on disk. It reserves no space ahead: there is a store for every
#: shuffle partition, and each would take megabytes before its first row.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_KEY = ["digest", "n_bytes"]
#: A group of equal texts is compared in so many parts, which meet afterwards.
_PARTS = 32


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _fold_into_state(arrivals: DataFrame, folder: str) -> DataFrame:
    """Stream the written arrivals through keyed state; one row per digest."""
    spark = arrivals.sparkSession
    arrivals.write.parquet(f"{folder}/arrivals")
    state = (spark.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", 2_000)
             .parquet(f"{folder}/arrivals").groupBy(*_KEY)
             .agg(F.max(F.struct("doc_id", "file")).alias("stays"), F.count("*").alias("group_size")))

    def write(batch: DataFrame, number: int) -> None:
        # a replayed batch overwrites its own folder, so it never counts twice
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress")
         .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    changes = spark.read.schema("digest string, n_bytes bigint, stays struct<doc_id:bigint,file:string>, "
                                "group_size bigint, batch bigint").parquet(f"{folder}/changes")
    return (changes.groupBy(*_KEY).agg(F.max(F.struct("batch", "group_size", "stays")).alias("latest"))
            .select(*_KEY, F.col("latest.stays.doc_id").alias("keep_id"),
                    F.col("latest.stays.file").alias("keep_file"), "latest.group_size"))


def _clashing(texts: DataFrame, state: DataFrame) -> DataFrame:
    """Digests that stand for more than one text."""
    repeated = state.filter("group_size > 1").select(
        *_KEY, F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int")
    return (texts.withColumn("part", part).join(repeated, [*_KEY, "part"], "left_semi")
            .groupBy(*_KEY, "part").agg(F.min("text").alias("low"), F.max("text").alias("high"))
            .groupBy(*_KEY).agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .filter("low <> high").select(*_KEY))


def deduplicate(docs: DataFrame, digest=text_digest) -> DataFrame:
    """Group the equal texts of ``docs(doc_id, text)``.

    Returns ``doc_id, keep_id, keep_file, group_size, kept, digest`` for every
    row. ``digest`` maps a text column to a string column.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/corpus/exact-dedup-{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"),
                        F.octet_length(text).cast("bigint").alias("n_bytes"), F.input_file_name().alias("file"))
    state = _fold_into_state(texts.drop("text"), folder)
    rows = docs.sparkSession.read.parquet(f"{folder}/arrivals").drop("file").join(state, _KEY)
    clashing = _clashing(texts.drop("file"), state)
    if not clashing.isEmpty():
        apart = texts.join(clashing, _KEY, "left_semi")
        groups = (apart.groupBy("text").agg(F.max(F.struct("doc_id", "file")).alias("stays"),
                                            F.count("*").alias("group_size"))
                  .select("text", F.col("stays.doc_id").alias("keep_id"), F.col("stays.file").alias("keep_file"),
                          "group_size"))
        rows = rows.join(clashing, _KEY, "left_anti").unionByName(
            apart.drop("file").join(groups, "text").drop("text"))
    return rows.select("doc_id", "keep_id", "keep_file", "group_size",
                       F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of rows that repeat both id and text one stays, too.
    """
    report = deduplicate(docs)
    names = docs.columns
    keyed = docs.withColumn("digest ", text_digest(F.coalesce("text", F.lit(""))))

    def matches(other: DataFrame):
        return keyed["digest "].eqNullSafe(other["digest"]) & keyed["doc_id"].eqNullSafe(other["doc_id"])

    dropped = report.filter("NOT kept").select("doc_id", "digest").distinct()
    twins = report.filter("kept").groupBy("doc_id", "digest").count().filter("count > 1")
    if twins.isEmpty():
        return keyed.join(dropped, matches(dropped), "left_anti").select(*names)
    single = keyed.join(dropped.unionByName(twins.drop("count")), matches(dropped), "left_anti")
    return single.unionByName(keyed.join(twins, matches(twins), "left_semi")
                              .dropDuplicates(["doc_id", "digest "])).select(*names)
