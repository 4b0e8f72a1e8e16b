"""Counts and rates with their uncertainty: mergeable daily summaries and bootstrap intervals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the values a summary keeps: errors of about 1%, and 128 KB at most.
SUMMARY_BITS = 14

REPLICATES = 1_000
#: How often 65,536 equally likely draws give each weight of a Poisson variable of mean 1.
_POISSON = np.repeat(np.arange(9), np.diff(np.round(65_536 * np.array(
    [0.0, 0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676, 0.99998975, 1.0]))).astype(int)).astype(np.int64)


def write_daily_summaries(logs: DataFrame, path: str, add: bool = False) -> str:
    """Write one summary of the known viewers per calendar date, ``watch_date, viewers``.

    With ``add``, only the dates that occur in ``logs`` are written, and all others stay as
    they are; else the table is replaced. A summary (a theta sketch) has a bounded size, however many viewers it covers.
    """
    daily = logs.where(F.col("user_id").isNotNull()).groupBy(F.to_date("watch_start_time").alias("watch_date")).agg(
        F.theta_sketch_agg("user_id", SUMMARY_BITS).alias("viewers"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if add else "static").partitionBy("watch_date").parquet(path)
    return path


def summaries_of(daily: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """One summary for each of the ``sets(name, watch_date)`` of dates, which may overlap."""
    return daily.join(sets, "watch_date").groupBy(name).agg(F.theta_union_agg("viewers", SUMMARY_BITS).alias("viewers"))


def overlap(first, second) -> list:
    """Estimated viewers of two summaries, of at least one, and of both."""
    size = F.theta_sketch_estimate
    return [size(first).alias("viewers_a"), size(second).alias("viewers_b"),
            size(F.theta_union(first, second, SUMMARY_BITS)).alias("viewers_either"),
            size(F.theta_intersection(first, second)).alias("viewers_both")]


def _weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """How often each key is drawn in each replicate: the same wherever the key occurs."""
    draws = np.arange(1, replicates // 4 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = keys.view(np.uint64)[:, None] + draws[None, :] + np.uint64(seed * 0xD1B54A32D192ED03 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return _POISSON[x.view(np.uint16)[:, :replicates]]


def rate_intervals(rows: DataFrame, group: str, label: str, owner: str, row_id: str, replicates: int = REPLICATES,
                   seed: int = 42) -> DataFrame:
    """Rate of ``label`` (0 or 1) per group with a 95% interval, ``group, events, rate, lower, upper``.

    In each replicate every owner, with all rows, is drawn a Poisson number of times
    (mean 1), which a hash of the owner decides. All replicates are thus summed in one pass
    over the rows and without copies of them. A row without an owner stands for itself.
    The sums are whole numbers, so the order of the rows changes nothing.
    """
    alone = F.col(owner).isNull()
    # repeated rows without an owner are told apart by a number
    single = rows.where(alone).groupBy(group, label, row_id).agg(F.count("*").alias("_n")).select(
        group, label, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"), row_id)
    keyed = rows.where(~alone).groupBy(group, owner).agg(F.count("*").alias("n"), F.sum(label).alias("s")).select(
        F.xxhash64(F.lit("owner"), owner).alias("key"), group, "n", "s").unionByName(single.select(
            F.xxhash64(F.lit("row"), row_id, label, "_copy").alias("key"), group, F.lit(1).cast("bigint").alias("n"),
            F.col(label).cast("bigint").alias("s")))

    def add_up(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 4_000):
                part = batch.slice(first, 4_000)
                key, of, n, s = (part.column(c).to_numpy(zero_copy_only=False) for c in ("key", group, "n", "s"))
                weights = _weights(key, replicates, seed)
                groups, place = np.unique(of, return_inverse=True)
                sums = [np.stack([v[place == g] @ weights[place == g] for g in range(len(groups))]) for v in (n, s)]
                yield pa.RecordBatch.from_pydict({
                    group: pa.array(np.repeat(groups, replicates)), "replicate": pa.array(np.tile(np.arange(replicates), len(groups))),
                    "n": pa.array(sums[0].ravel()), "s": pa.array(sums[1].ravel())})

    drawn = keyed.mapInArrow(add_up, f"`{group}` bigint, replicate bigint, n bigint, s bigint").groupBy(group, "replicate").agg(
        (F.sum("s") / F.nullif(F.sum("n"), F.lit(0))).alias("_rate"))
    bounds = drawn.groupBy(group).agg(F.percentile("_rate", F.array(F.lit(0.025), F.lit(0.975))).alias("_b"))
    totals = keyed.groupBy(group).agg(F.sum("n").alias("events"), (F.sum("s") / F.sum("n")).alias("rate"))
    # an owner alone may never be drawn
    return totals.join(bounds, group).select(group, "events", "rate", F.coalesce(F.col("_b")[0], "rate").alias("lower"),
                                             F.coalesce(F.col("_b")[1], "rate").alias("upper"))
