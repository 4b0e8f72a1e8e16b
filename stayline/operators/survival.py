"""Time until an end that not everybody has reached: survival curves and their comparison.

Each subject has a duration, whether it ended there (``ended`` 1) or was last seen
still going (0), and a group. Subjects are counted per group and duration before
anything else, so the windows run over durations, not over subjects.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.96


def duration_counts(subjects: DataFrame, group: str, duration: str, ended: str) -> DataFrame:
    """Per group and duration: ``lapsed``, ``censored``, and ``at_risk``, those who lasted at least as long."""
    counts = subjects.groupBy(group, duration).agg(
        F.sum(F.col(ended)).cast("bigint").alias("lapsed"), F.sum(1 - F.col(ended)).cast("bigint").alias("censored"))
    longer = Window.partitionBy(group).orderBy(F.col(duration).desc())
    return counts.withColumn("at_risk", F.sum(F.col("lapsed") + F.col("censored")).over(longer))


def survival_curve(counts: DataFrame, group: str, duration: str) -> DataFrame:
    """The product-limit estimate of the share that goes on beyond each duration,
    with 95% bounds from Greenwood's variance.

    The product is taken over logarithms. Once everybody left has ended, the share
    and its bounds are 0.
    """
    so_far = Window.partitionBy(group).orderBy(duration)
    left = F.col("at_risk") - F.col("lapsed")
    last = F.max((left == 0).cast("int")).over(so_far) == 1
    some = F.when(left > 0, left)
    share = F.exp(F.sum(F.coalesce(F.log(some / F.col("at_risk")), F.lit(0.0))).over(so_far))
    variance = F.sum(F.coalesce(F.col("lapsed") / (F.col("at_risk").cast("double") * some), F.lit(0.0))).over(so_far)
    curve = counts.select("*", F.when(last, 0.0).otherwise(share).alias("survival"), (Z_95 * F.sqrt(variance)).alias("_by"))

    def bound(sign: int):
        return F.least(F.greatest(F.col("survival") * (1 + sign * F.col("_by")), F.lit(0.0)), F.lit(1.0))
    return curve.select(group, duration, "at_risk", "lapsed", "censored", "survival",
                        bound(-1).alias("lower"), bound(1).alias("upper"))


def chi_square_tail(value: float, degrees: int) -> float:
    """The chance that a chi-square variable with so many degrees of freedom reaches ``value``."""
    half = value / 2
    tail, k = (math.erfc(math.sqrt(half)), 1) if degrees % 2 else (math.exp(-half), 2)
    while k < degrees:  # two more degrees add one term
        tail += half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
        k += 2
    return min(tail, 1.0)


def log_rank_test(subjects: DataFrame, group: str, duration: str, ended: str) -> DataFrame:
    """Whether the groups end at different rates.

    Per group, the subjects that ended stand beside the number expected if all groups
    shared one curve. The statistic sets the differences against their variance, which
    allows for subjects that end together. Groups are few: each is a column
    of the table of durations, and only their sums reach the driver. The statistic is
    null for a single group, or when the groups never stood at risk together.
    """
    spark, known = subjects.sparkSession, subjects.where(F.col(group).isNotNull())
    names = [row[0] for row in known.select(group).distinct().orderBy(group).collect()]
    if not names:
        return spark.createDataFrame([], f"{group} string, players bigint, lapsed bigint, expected_lapsed double, "
                                         "chi_square double, p_value double")
    each = range(len(names))
    at = known.groupBy(duration).agg(
        *[F.count_if(F.col(group) == name).alias(f"n{i}") for i, name in enumerate(names)],
        *[F.sum(F.when(F.col(group) == name, F.col(ended)).otherwise(0)).alias(f"d{i}") for i, name in enumerate(names)])
    longer = Window.orderBy(F.col(duration).desc())  # one row per duration
    risk = at.select(*[f"d{i}" for i in each], *[F.sum(f"n{i}").over(longer).cast("double").alias(f"r{i}") for i in each])
    risk = risk.withColumn("d", sum(F.col(f"d{i}") for i in each)).withColumn("r", sum(F.col(f"r{i}") for i in each))
    spread = F.col("d") * F.try_divide(F.col("r") - F.col("d"), F.col("r") - 1)
    share = [F.col(f"r{i}") / F.col("r") for i in each]
    sums = risk.agg(
        *[F.sum(f"d{i}") for i in each], *[F.max(f"r{i}") for i in each], *[F.sum(F.col("d") * share[i]) for i in each],
        *[F.coalesce(F.sum(spread * share[i] * ((1.0 if i == j else 0.0) - share[j])), F.lit(0.0)) for i in each for j in each]
    ).first()
    k = len(names)
    lapsed, players, expected = sums[:k], sums[k:2 * k], sums[2 * k:3 * k]
    variance = np.array(sums[3 * k:]).reshape(k, k)[:-1, :-1]
    chi_square = p_value = None
    if k > 1 and np.linalg.matrix_rank(variance) == k - 1:
        apart = (np.array(lapsed, dtype=float) - np.array(expected))[:-1]
        chi_square = float(apart @ np.linalg.solve(variance, apart))
        p_value = round(chi_square_tail(chi_square, k - 1), 6)
    return spark.createDataFrame(
        [(name, int(players[i]), int(lapsed[i]), float(expected[i]), chi_square, p_value) for i, name in enumerate(names)],
        f"{group} string, players bigint, lapsed bigint, expected_lapsed double, chi_square double, p_value double")
