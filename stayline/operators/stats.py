"""Exact quantiles, histograms, box statistics and table profiles.

Quantiles are linearly interpolated at position ``(n - 1) * q`` over the
sorted values. They are computed exactly and without holding a group's
values in one task: values are counted, the counts get distributed running
totals (:mod:`stayline.operators.ordering`) and the two values around each
position are picked by a range match against a small table of targets.
One-row statistics (minimum, maximum, totals) enter the row-wise
expressions as scalar subqueries, which Spark runs once and inlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpointed
from .ordering import running_totals


def exact_quantiles(df: DataFrame, column: str, probs, group_cols=()) -> DataFrame:
    """One row per (group, probability): the interpolated quantile ``value``.

    Nulls are ignored; a group without values has no rows. The value is
    ``lo + (hi - lo) * frac``, which is exactly ``lo`` when the two
    neighbouring values are equal, so edges cut between tied values never
    split them. The groups are few (labels, tiers, features): one row per
    group and probability is broadcast.
    """
    g = list(group_cols)
    x = F.col(column)
    counts = checkpointed(df.where(x.isNotNull())
                          .groupBy(*g, x.alias("_x"))
                          .agg(F.count(F.lit(1)).alias("_c")))
    cum = running_totals(counts, ["_x"], ["_c"], g)
    sizes = counts.groupBy(*g).agg(F.sum("_c").alias("_n"))
    targets = (sizes
               .select(*g, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("probability"))
               .withColumn("_pos", (F.col("_n") - 1).cast("double") * F.col("probability"))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.ceil("_pos"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    start = F.col("cum__c") - F.col("_c")
    end = F.col("cum__c")
    cond = ((start <= F.col("_lo")) & (F.col("_lo") < end)) | ((start <= F.col("_hi")) & (F.col("_hi") < end))
    t = F.broadcast(targets).alias("t")  # groups times probabilities
    c = cum.alias("c")
    keys = [F.col(f"c.{k}") == F.col(f"t.{k}") for k in g]
    joined = c.join(t, on=keys + [cond], how="inner")
    picked = joined.select(
        *[F.col(f"t.{k}").alias(k) for k in g], F.col("t.probability").alias("probability"),
        F.col("t._frac").alias("_frac"),
        F.when((start <= F.col("t._lo")) & (F.col("t._lo") < end), F.col("c._x")).alias("_vlo"),
        F.when((start <= F.col("t._hi")) & (F.col("t._hi") < end), F.col("c._x")).alias("_vhi"))
    agg = picked.groupBy(*g, "probability").agg(
        F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.first("_frac").alias("_frac"))
    lo = F.col("_vlo").cast("double")
    hi = F.col("_vhi").cast("double")
    value = F.when(lo == hi, lo).otherwise(lo + (hi - lo) * F.col("_frac"))
    return agg.select(*g, "probability", value.alias("value"))


def quantile_columns(df: DataFrame, column: str, probs, names, group_cols=()) -> DataFrame:
    """Exact quantiles in wide form: one row per group, one column per name."""
    q = exact_quantiles(df, column, probs, group_cols)
    g = list(group_cols)
    aggs = [F.max(F.when(F.col("probability") == F.lit(float(p)), F.col("value"))).alias(n)
            for p, n in zip(probs, names)]
    if g:
        return q.groupBy(*g).agg(*aggs)
    return q.agg(*aggs)


def scalar_quantile(df: DataFrame, column: str, prob: float) -> Column:
    """One exact quantile as a scalar subquery column."""
    return exact_quantiles(df, column, [prob]).select("value").scalar()


def quantile_edges(df: DataFrame, column: str, probs) -> DataFrame:
    """One row with ``edges``, the exact quantiles in probability order.

    When two edges are equal the binning is undefined, so evaluating the
    row raises an error instead of returning edges.
    """
    q = exact_quantiles(df, column, probs)
    arr = F.transform(F.array_sort(F.collect_list(F.struct("probability", "value"))), lambda s: s["value"])
    edges = q.agg(arr.alias("edges"))
    dup = F.exists(F.sequence(F.lit(1), F.greatest(F.size("edges") - 1, F.lit(1))),
                   lambda i: (F.size("edges") > 1) & (F.element_at("edges", i) == F.element_at("edges", i + 1)))
    return edges.select(
        F.when(dup, F.raise_error(F.lit("quantile edges are not distinct; bins would be empty or ambiguous")))
        .otherwise(F.col("edges")).alias("edges"))


def rank_by_edges(x: Column, edges: Column, first: int, count: int) -> Column:
    """Number of the edges ``edges[first .. first + count - 1]`` (1-based)
    strictly below ``x``: right-closed bins whose first bin includes the
    minimum, so equal values share a bin. The edges may be a scalar subquery,
    so the count is written out instead of using a lambda."""
    terms = [F.when(x > F.element_at(edges, first + i), 1).otherwise(0) for i in range(count)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def equal_width_histogram(df: DataFrame, column: str, bins: int, count_name: str,
                          closed: str = "left") -> DataFrame:
    """Histogram with ``bins`` equal-width bins over the observed range.

    ``closed="left"``: bin i covers [lo + i w, lo + (i + 1) w), the last bin
    also holds the maximum; a constant column is widened by 0.5 each way.
    ``closed="right"``: bin i covers (edge i, edge i + 1], with the first
    edge lowered by 0.1% of the range so the minimum is counted; a constant
    column is widened by 0.1% of its value each way (0.001 when it is 0).
    Empty bins are kept, so the result always has ``bins`` rows.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    mn = vals.select(F.min("_x")).scalar()
    mx = vals.select(F.max("_x")).scalar()
    if closed == "left":
        lo = F.when(mn == mx, mn - F.lit(0.5)).otherwise(mn)
        hi = F.when(mn == mx, mx + F.lit(0.5)).otherwise(mx)
    else:
        pad = F.when(mn == F.lit(0.0), F.lit(0.001)).otherwise(F.abs(mn) * F.lit(0.001))
        lo = F.when(mn == mx, mn - pad).otherwise(mn)
        hi = F.when(mn == mx, mx + pad).otherwise(mx)
    width = (hi - lo) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), hi).otherwise(lo + i.cast("double") * width)

    v = F.col("_x")
    if closed == "left":
        guess = F.least(F.greatest(F.floor((v - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
        # nudge the arithmetic guess so the bin agrees with the stated edges
        b = (F.when((guess > 0) & (v < edge(guess)), guess - 1)
             .when((guess < bins - 1) & (v >= edge(guess + 1)), guess + 1)
             .otherwise(guess))
    else:
        guess = F.least(F.greatest(F.ceil((v - lo) / width) - 1, F.lit(0)), F.lit(bins - 1)).cast("int")
        b = (F.when((guess > 0) & (v <= edge(guess)), guess - 1)
             .when((guess < bins - 1) & (v > edge(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = edge(F.col("bin"))
    if closed == "right":
        lower = F.when(F.col("bin") == 0, lo - (hi - lo) * F.lit(0.001)).otherwise(lower)
    out = (grid.join(F.broadcast(counts), "bin", "left")
           .select("bin", lower.alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                   F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))
    # with no values at all there is no range: bins keep NULL edges and 0 counts
    return out.orderBy("bin")


def box_stats(df: DataFrame, column: str, group_cols, count_name: str = "players") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and
    the number of values outside the whiskers, per group."""
    g = list(group_cols)
    qs = quantile_columns(df, column, [0.25, 0.5, 0.75], ["q1", "median", "q3"], g)
    x = F.col(column)
    vals = df.select(*g, x.alias("_x")).where(F.col("_x").isNotNull())
    if g:
        joined = vals.join(F.broadcast(qs), g)  # one row per group
    else:
        joined = vals.select("_x", *[qs.select(c).scalar().alias(c) for c in ("q1", "median", "q3")])
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    agg = joined.groupBy(*g).agg(
        F.count(F.lit(1)).alias(count_name),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("_x") >= lo_fence, F.col("_x"))).cast("double").alias("whisker_low"),
        F.max(F.when(F.col("_x") <= hi_fence, F.col("_x"))).cast("double").alias("whisker_high"),
        F.sum(F.when((F.col("_x") < lo_fence) | (F.col("_x") > hi_fence), 1).otherwise(0))
        .cast("bigint").alias("outliers"))
    return agg


def describe_numeric(df: DataFrame, columns, percentiles=(0.25, 0.5, 0.75),
                     names=("p25", "p50", "p75")) -> DataFrame:
    """Per column: count, mean, sample standard deviation, min, the given
    interpolated percentiles and max; one row per column, named ``feature``.

    An empty table gives a count of 0 and nulls. The columns are stacked into (feature, value) pairs first, so one pass of
    grouped aggregation covers every column.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("s")).select("s.feature", "s.value")
    basic = stacked.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = quantile_columns(stacked, "value", list(percentiles), list(names), ["feature"])
    features = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature"))
    return features.join(basic, "feature", "left").join(qs, "feature", "left").select(
        "feature", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", *names, "max")


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequencies of each exact value of ``column``, null included as a value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, its position, type and non-null count.

    Every column's count is taken in one aggregation pass; the single result
    row is then unpivoted.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    spark: SparkSession = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, c, f.dataType.simpleString()) for i, (c, f) in enumerate(zip(cols, df.schema.fields))],
        T.StructType([T.StructField("position", T.IntegerType()),
                      T.StructField("column_name", T.StringType()),
                      T.StructField("data_type", T.StringType())]))
    nn = counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("non_null")) for i in range(len(cols))
    ])).alias("s")).select("s.position", "s.non_null", "rows")
    return (meta.join(F.broadcast(nn), "position")
            .select("position", "column_name", "data_type",
                    F.col("non_null").cast("bigint").alias("non_null"),
                    F.col("rows").cast("bigint").alias("rows"))
            .orderBy("position"))
