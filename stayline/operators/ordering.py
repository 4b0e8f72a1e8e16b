"""Running totals over a global order without a single-partition window.

A window with no ``partitionBy`` runs in one task, which does not survive
event-sized input, and neither does a window per group when one group holds
a third of all rows. :func:`running_totals` then sorts the rows by group and order
into ranges with Spark's range partitioner, runs the window within each range
and adds what the group had gathered in earlier ranges. The number of ranges
follows the number of rows. Groups that are all small enough for a task each take a
plain window, which shuffles the rows once.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

# Rows that one task sorts.
ROWS_PER_RANGE = 1_000_000


def running_totals(df: DataFrame, order_cols, value_cols, group_cols=(), descending: bool = False,
                   inclusive: bool = True, prefix: str = "cum_",
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``cum_<v>`` for each value column: the sum of ``v`` over the rows of
    the same group that come before the row (and the row itself when
    ``inclusive``) in the given order. Nulls come first in ascending order.

    The order should be total (end it with a unique key): rows that tie on every
    column stay in one range. ``df`` is read three times, so write it first when
    it is costly to compute.
    """
    groups, values = list(group_cols), list(value_cols)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    if groups and df.groupBy(*groups).count().where(F.col("count") > rows_per_range).isEmpty():
        so_far = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        sums = {v: F.sum(v).over(so_far) for v in values}
        return df.select("*", *[(s if inclusive else s - F.col(v)).alias(prefix + v) for v, s in sums.items()])
    ranges = max(1, ceil(df.count() / rows_per_range))
    # written once: borders drawn from a second sample of the rows could differ
    ranged = checkpointed(df.repartitionByRange(ranges, *[F.col(g).asc() for g in groups], *order)
                          .withColumn("_range", F.spark_partition_id()))

    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # only the first group of a range can have begun in an earlier one, so this has at most one row per range
    carried = totals.select(
        *[F.col(g).alias(f"_group_{g}") for g in groups], F.col("_range").alias("_into"),
        F.count(F.lit(1)).over(earlier).alias("_begun"),
        *[F.sum(v).over(earlier).alias(f"_carried_{v}") for v in values]).where("_begun > 0")

    within = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"_local_{v}") for v in values])
    same = [F.col(g).eqNullSafe(F.col(f"_group_{g}")) for g in groups]
    joined = local.join(F.broadcast(carried), reduce(and_, same, F.col("_range") == F.col("_into")), "left")

    def total(v):
        up_to = F.coalesce(f"_carried_{v}", F.lit(0)) + F.col(f"_local_{v}")
        return (up_to if inclusive else up_to - F.col(v)).alias(prefix + v)
    return joined.select(*df.columns, *[total(v) for v in values])
