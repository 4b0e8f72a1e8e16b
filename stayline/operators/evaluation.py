"""Classifier evaluation over a scored table with ``y_true`` (0/1),
``y_proba`` (score) and ``y_pred`` (0/1) columns.

All metrics are DataFrame aggregates. The exact ROC AUC, ROC curve and
precision-recall curve need counts accumulated over the score order; they
first count positives and negatives per distinct score (a map-side
combined aggregation, so a score shared by many rows is one row) and then
accumulate with :func:`stayline.operators.ordering.running_totals`, which
never funnels the whole order through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import episode_bucket
from ..session import checkpointed
from .ordering import running_totals
from .stats import equal_width_histogram


def scored_baseline(logs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The logged propensity as a predictor of the next-episode label."""
    return (logs.where(F.col("p_continue").isNotNull())
            .select("event_id", "user_id", "item_id", "item_title", "episode_number",
                    "completed_fraction", "engagement_level",
                    F.col("label_next_episode").alias("y_true"),
                    F.col("p_continue").alias("y_proba"),
                    (F.col("p_continue") >= F.lit(threshold)).cast("bigint").alias("y_pred")))


def _safe_ratio(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def _cells(pred: DataFrame, group_cols=()) -> DataFrame:
    t, p = F.col("y_true"), F.col("y_pred")

    def cell(cond, name):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(name)
    return pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        cell((t == 1) & (p == 1), "tp"), cell((t == 0) & (p == 1), "fp"),
        cell((t == 1) & (p == 0), "fn"), cell((t == 0) & (p == 0), "tn"))


def binary_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    c = _cells(pred)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n_rows"))
    return c.select("n_rows",
                    _safe_ratio(tp + tn, n).alias("accuracy"),
                    _safe_ratio(tp, tp + fp).alias("precision"),
                    _safe_ratio(tp, tp + fn).alias("recall"),
                    _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Counts per (y_true, y_pred); all four cells, empty ones as 0."""
    c = _cells(pred)
    return c.select(F.explode(F.array(
        F.struct(F.lit(0).cast("bigint").alias("y_true"), F.lit(0).cast("bigint").alias("y_pred"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).cast("bigint").alias("y_true"), F.lit(1).cast("bigint").alias("y_pred"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).cast("bigint").alias("y_true"), F.lit(0).cast("bigint").alias("y_pred"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).cast("bigint").alias("y_true"), F.lit(1).cast("bigint").alias("y_pred"), F.col("tp").alias("rows")),
    )).alias("c")).select("c.y_true", "c.y_pred", F.coalesce("c.rows", F.lit(0)).cast("bigint").alias("rows"))


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and the
    macro and support-weighted averages."""
    c = _cells(pred)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n_rows"))
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    f1_1 = _safe_ratio(2 * tp, 2 * tp + fp + fn)
    f1_0 = _safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _safe_ratio(tp + tn, n)

    def wavg(a0, a1):
        return _safe_ratio(a0 * s0 + a1 * s1, n)

    def row(label, precision, recall, f1, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))
    return c.select(F.explode(F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )).alias("r")).select("r.*")


def score_counts(pred: DataFrame, group_cols=()) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return pred.groupBy(*group_cols, "y_proba").agg(
        F.sum(F.when(F.col("y_true") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("y_true") == 0, 1).otherwise(0)).cast("bigint").alias("neg"))


def roc_auc(pred: DataFrame, group_cols=()) -> DataFrame:
    """Exact ROC AUC: the share of (positive, negative) pairs ranked in the
    right order, tied scores counting one half. NULL with one class."""
    g = list(group_cols)
    # written once, so that ordering the scores does not compute them again
    counts = checkpointed(score_counts(pred.where(F.col("y_proba").isNotNull()), g))
    below = running_totals(counts, ["y_proba"], ["neg"], g, inclusive=False)
    agg = below.groupBy(*g).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") + F.col("neg") * F.lit(0.5))).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")))
    out = agg.select(*g, "positives", "negatives", auc.alias("roc_auc"))
    if not g:
        # an empty table still reports one row
        return (counts.sparkSession.range(1).join(out, how="left")
                .select(F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), "roc_auc"))
    return out


def _descending_counts(pred: DataFrame) -> DataFrame:
    """Per distinct score in descending order: its index (1 = highest), its
    own counts and the counts of all rows scoring at least as high."""
    # both written once: the order reads the counts three times, and the curves their totals and points
    counts = checkpointed(score_counts(pred.where(F.col("y_proba").isNotNull()))
                          .withColumn("one", F.lit(1).cast("bigint")))
    return checkpointed(running_totals(counts, ["y_proba"], ["one", "pos", "neg"], descending=True)
                        .withColumnRenamed("cum_one", "idx"))


def roc_curve(pred: DataFrame) -> DataFrame:
    """ROC points per distinct score, highest first, after a (0, 0) origin.

    A score other than the first and last is dropped when its own counts
    equal those of the next lower score: the three points are collinear.
    Without a negative (positive) row the false (true) positive rate is NULL.
    """
    d = _descending_counts(pred)
    positives, negatives, last = d.agg(F.sum("pos"), F.sum("neg"), F.max("idx")).first()
    nxt = d.select((F.col("idx") - 1).alias("idx"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    marked = d.join(nxt, "idx", "left")
    same = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = marked.where((F.col("idx") == 1) | (F.col("idx") == last) | ~F.coalesce(same, F.lit(False)))
    kept = kept.withColumn("one", F.lit(1).cast("bigint"))
    numbered = running_totals(kept, ["y_proba"], ["one"], descending=True)
    points = numbered.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("y_proba").alias("threshold"),
        F.try_divide("cum_neg", F.lit(negatives)).alias("fpr"),
        F.try_divide("cum_pos", F.lit(positives)).alias("tpr"))
    origin = pred.sparkSession.range(1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points).orderBy("point")


def precision_recall_curve(pred: DataFrame) -> DataFrame:
    """Precision and recall of ``y_proba >= t`` at every distinct score t."""
    d = _descending_counts(pred)
    positives = d.select(F.sum("pos")).scalar()
    predicted = F.col("cum_pos") + F.col("cum_neg")
    return d.select(
        F.col("y_proba").alias("threshold"),
        _safe_ratio(F.col("cum_pos"), predicted).alias("precision"),
        F.when(positives == 0, F.lit(0.0)).otherwise(F.col("cum_pos") / positives).alias("recall"))


def metrics_by_episode_bucket(pred: DataFrame) -> DataFrame:
    """Rows, accuracy and AUC within early, middle and late episodes."""
    b = pred.where(F.col("episode_number").isNotNull()).withColumn("bucket", episode_bucket())
    acc = b.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("accuracy"))
    auc = roc_auc(b, ["bucket"]).select("bucket", "roc_auc")
    return acc.join(auc, "bucket", "left").select("bucket", "n_rows", "accuracy", "roc_auc").orderBy("bucket")


def score_histogram(pred: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width, right-closed histogram of the scores over their range."""
    return equal_width_histogram(pred, "y_proba", bins, "rows", closed="right")


def reliability_table(rows: DataFrame, score: str, calibrated: str, bins: int = 10) -> DataFrame:
    """Predicted against observed rates within equal bins of the ``calibrated``
    probability, with the Brier score of both probabilities."""
    p, s, y = (F.col(c).cast("double") for c in (calibrated, score, "y_true"))
    return rows.groupBy(F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(s).alias("mean_score"), F.avg(p).alias("mean_calibrated"),
        F.avg(y).alias("observed_rate"), F.avg((s - y) * (s - y)).alias("brier_score"),
        F.avg((p - y) * (p - y)).alias("brier_calibrated")).orderBy("bin")
