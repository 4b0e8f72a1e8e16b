"""Seeded sampling and splitting that do not depend on partitioning.

Every draw is a keyed hash of (seed, purpose, key), see
:func:`stayline.functions.columns.keyed_uniform`, so the result stays the same
for any partitioning or row order.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import keyed_uniform
from ..session import checkpointed
from .ordering import running_totals

# Copies of one row that a task numbers before the next task takes over.
COPIES_PER_TASK = 65_536

# Rows per bucket of draws; the split sorts one bucket per class.
ROWS_PER_BUCKET = 100_000

# Weights are counted in units of this share of the total.
WEIGHT_UNITS = 2 ** 50


def number_copies(df: DataFrame, key: str) -> DataFrame:
    """One row (``key``, ``copy_index``) per row of ``df``: the rows that share
    a key are numbered from 0.

    Keys are counted map-side first and the numbers made anew in blocks, so the
    rows of a frequent key never meet in one task.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    blocks = counted.select(key, "_copies", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(COPIES_PER_TASK).cast("bigint"))).alias("_from"))
    last = F.least(F.col("_copies"), F.col("_from") + COPIES_PER_TASK) - 1
    return blocks.repartition(key, "_from").select(key, F.explode(F.sequence("_from", last)).alias("copy_index"))


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement.

    Rows that share ``key`` must be copies of each other. Each copy has its own
    draw and the ``n`` lowest win, found on the keys alone; only the winners'
    rows are then fetched.
    """
    draw = keyed_uniform(seed, purpose, F.col(key), F.col("copy_index"))
    winners = (number_copies(df, key).withColumn("_u", draw).orderBy("_u", key, "copy_index").limit(n)
               .groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_times")))
    rows = df.join(winners, F.col(key).eqNullSafe(F.col("_key"))).dropDuplicates([key])
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_times")))) \
        .select(*df.columns)


def stratified_split(df: DataFrame, label: str, keys, test_size: float = 0.2, seed: int = 42,
                     purpose: str = "split", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Tag every row ``train`` or ``valid``; within each label class of size
    c exactly ``round(test_size * c)`` rows (halves up) are ``valid``: those
    with the lowest draws.

    ``keys`` must identify a row (for repeated events add a column that
    tells the copies apart, such as their position in the viewer's history).
    Draws are counted per class and bucket, only the bucket that holds a class's
    last valid row is sorted, and all rows are tagged by comparison with it. No
    full row is shuffled. The label has few values: one row per class is broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    drawn = df.withColumn("_u", keyed_uniform(seed, purpose, *[F.col(k) for k in keys]))
    buckets = max(1, ceil(df.count() / rows_per_bucket))
    bucket = F.floor(F.col("_u") * buckets)
    per_class = Window.partitionBy("_class")
    counts = drawn.groupBy(F.col(label).alias("_class"), bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    holding = (counts
               .withColumn("_quota", F.floor(F.sum("_n").over(per_class) * F.lit(float(test_size)) + F.lit(0.5)))
               .withColumn("_upto", F.sum("_n").over(per_class.orderBy("_bucket")))
               .where((F.col("_upto") >= F.col("_quota")) & (F.col("_upto") - F.col("_n") < F.col("_quota")))
               .select("_class", "_bucket", (F.col("_quota") - F.col("_upto") + F.col("_n")).alias("_rank")))
    order = F.struct("_u", *keys)
    last_valid = (drawn.select(F.col(label).alias("_label"), bucket.alias("_in"), order.alias("_last"))
                  .join(F.broadcast(holding), F.col("_label").eqNullSafe(F.col("_class"))
                        & F.col("_in").eqNullSafe(F.col("_bucket")))
                  .withColumn("_place", F.row_number().over(per_class.orderBy("_last")))
                  .where(F.col("_place") == F.col("_rank")).select("_class", "_last"))
    tagged = drawn.join(F.broadcast(last_valid), F.col(label).eqNullSafe(F.col("_class")), "left")
    return tagged.select(*df.columns, F.when(order <= F.col("_last"), "valid").otherwise("train").alias("split"))


def weighted_draw(users: DataFrame, items: DataFrame, k: int, seed: int = 42,
                  user_key: str = "user_id", item_key: str = "item_id", weight: str = "weight") -> DataFrame:
    """For every user, ``min(k, items)`` distinct items drawn one after another
    without replacement, each draw proportional to the remaining weights.

    The items lie end to end on a line, each as long as its weight. A draw is a
    point on what is left of that line once the user's earlier items are cut
    out; moving it past those cuts gives its place on the whole line, and an
    equi-join on a bucket of the line finds the item there. Every draw hits a new
    item, so there are exactly ``k`` joins however uneven the weights are.
    """
    weights = items.select(F.col(item_key).alias("_item"), F.col(weight).cast("double").alias("_w")) \
        .where(F.col("_w") > 0)
    n_items, total = weights.agg(F.count(F.lit(1)), F.sum("_w")).first()
    # whole units: each item starts exactly where the one before it ends
    units = weights.select("_item", F.greatest(F.lit(1), F.round(F.col("_w") / F.lit(total) * WEIGHT_UNITS))
                           .cast("bigint").alias("_length"))
    line = checkpointed(running_totals(units, ["_item"], ["_length"])
                        .select("_item", "_length", (F.col("cum__length") - F.col("_length")).alias("_start")))
    end = line.agg(F.sum("_length")).first()[0] or 0
    width = max(1, end // max(1, 4 * n_items))  # a bucket's length on the line

    def bucket(place):
        return F.floor(place / F.lit(width)).cast("bigint")
    spots = line.select("*", F.explode(F.sequence(
        bucket(F.col("_start")), bucket(F.col("_start") + F.col("_length") - 1))).alias("_bucket"))

    cut = "struct<_start:bigint,_length:bigint,item:bigint,draw_order:int>"
    state = (users.select(F.col(user_key).alias("_user")).where(F.col("_user").isNotNull()).distinct()
             .withColumn("_drawn", F.array().cast(f"array<{cut}>")))
    for draw in range(1, min(k, n_items) + 1):
        left = F.lit(end) - F.aggregate("_drawn", F.lit(0).cast("bigint"), lambda sum_, c: sum_ + c["_length"])
        point = F.least(F.floor(keyed_uniform(seed, "draw", F.col("_user"), F.lit(draw)) * left), left - 1)
        place = F.aggregate("_drawn", point.cast("bigint"), lambda at, c: at + F.when(
            at >= c["_start"], c["_length"]).otherwise(F.lit(0).cast("bigint")))
        placed = state.select("_user", "_drawn", place.alias("_place")).withColumn("_bucket", bucket(F.col("_place")))
        found = placed.join(spots, "_bucket").where(
            (F.col("_place") >= F.col("_start")) & (F.col("_place") < F.col("_start") + F.col("_length")))
        new = F.struct("_start", "_length", F.col("_item").alias("item"), F.lit(draw).alias("draw_order"))
        state = found.select("_user", F.array_sort(F.concat("_drawn", F.array(new))).alias("_drawn"))
    return state.select("_user", F.explode("_drawn").alias("_d")).select(
        F.col("_user").alias(user_key), F.col("_d.item").alias(item_key), F.col("_d.draw_order").alias("draw_order"))
