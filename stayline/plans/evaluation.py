"""Evaluation of the logged continuation propensity, sampling and checks
over the viewing log. Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as E
from ..operators import features as X
from ..operators import sampling as R
from ..operators import catalog as K
from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import show_entries, viewers, watch_events
from .params import busiest_episode, busiest_item


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.scored_baseline(watch_events(spark, tables_dir))


def baseline_binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the propensity at 0.5."""
    return E.binary_metrics(_scored(spark, tables_dir))


def baseline_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the propensity."""
    return E.roc_auc(_scored(spark, tables_dir))


def baseline_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by true and predicted label."""
    return E.confusion_matrix(_scored(spark, tables_dir))


def baseline_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the propensity with collinear points dropped."""
    return E.roc_curve(_scored(spark, tables_dir))


def baseline_pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at every distinct propensity."""
    return E.precision_recall_curve(_scored(spark, tables_dir))


def baseline_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return E.classification_report(_scored(spark, tables_dir))


def baseline_metrics_by_episode_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, accuracy and AUC per episode bucket."""
    return E.metrics_by_episode_bucket(_scored(spark, tables_dir))


def baseline_score_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Right-closed histogram of the propensity over its observed range."""
    return E.score_histogram(_scored(spark, tables_dir), bins)


def episode_prediction_rows(spark: SparkSession, tables_dir: str, item_id: int | None = None,
                            episode_number: int | None = None, n: int = 20) -> DataFrame:
    """Example scored rows of one item and episode (default: the busiest
    item and its busiest episode), first by event id."""
    logs = watch_events(spark, tables_dir)
    item_id = busiest_item(logs) if item_id is None else item_id
    episode_number = busiest_episode(logs, item_id) if episode_number is None else episode_number
    rows = E.scored_baseline(logs).where((F.col("item_id") == F.lit(item_id))
                                         & (F.col("episode_number") == F.lit(episode_number)))
    cols = ["event_id", "user_id", "item_title", "episode_number", "completed_fraction",
            "engagement_level", "y_true", "y_proba", "y_pred"]
    return rows.select(*cols).orderBy(*cols).limit(n)


def sample_watch_events(spark: SparkSession, tables_dir: str, n: int = 8000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) viewing rows, uniformly without replacement."""
    logs = watch_events(spark, tables_dir)
    sample = R.sample_rows(logs, n, key="event_id", seed=seed)
    return sample.select("event_id", "user_id", "item_id", "episode_number", "label_next_episode", "p_continue")


def weighted_item_draw(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """For every viewer, k distinct eligible items drawn in proportion to score weights."""
    weights = K.score_weights(K.eligible_items(K.flatten_catalog(show_entries(spark, tables_dir))))
    return R.weighted_draw(viewers(spark, tables_dir), weights, k, seed)


def validate_watch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every viewing event; write passing rows to a clean table and
    failing rows with their first failed check to a quarantine table."""
    logs = watch_events(spark, tables_dir).withColumn("reason", X.validation_reason())
    clean_path = work_dir(spark, tables_dir, "viewing", "clean_events")
    quarantine_path = work_dir(spark, tables_dir, "viewing", "quarantined_events")
    write_table(logs.where(F.col("reason").isNull()).drop("reason"), clean_path)
    write_table(logs.where(F.col("reason").isNotNull()), quarantine_path)
    return spark.read.parquet(quarantine_path).select("event_id", "reason")


def approx_item_reach(spark: SparkSession, tables_dir: str, precision: int = 14) -> DataFrame:
    """Distinct viewers per item, estimated with sketches of at most
    ``2 ** precision`` bytes: a relative error below 1% at the default.

    A sketch stays small for an item with few viewers and never grows past its
    bound for a popular one; repeats cannot change it. The row count is exact.
    """
    return watch_events(spark, tables_dir).groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias("approx_viewers"),
        F.count(F.lit(1)).alias("events"))
