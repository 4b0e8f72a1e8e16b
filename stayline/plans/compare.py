"""Side-by-side views of the viewing and play datasets, one table with a
``dataset`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import play as P
from ..operators import stats as S
from ..sources.tables import play_records, watch_events
from .play import churn_table


def compare_distributions(spark: SparkSession, tables_dir: str, bins: int = 50,
                          churn: DataFrame | None = None) -> DataFrame:
    """Fifty-bin histograms of watch time per event and playtime per player,
    each over its own range, no unit conversion. ``churn`` is the churn table, if
    the caller has it."""
    churn = churn_table(spark, tables_dir) if churn is None else churn
    viewing = S.equal_width_histogram(watch_events(spark, tables_dir), "watch_time_sec", bins, "rows")
    play = S.equal_width_histogram(churn, "total_playtime_value", bins, "rows")
    return (viewing.select(F.lit("viewing").alias("dataset"), "*")
            .unionByName(play.select(F.lit("play").alias("dataset"), "*")))


def compare_rates(spark: SparkSession, tables_dir: str, churn: DataFrame | None = None) -> DataFrame:
    """Continuation rate over viewing events beside churn rate over players.
    ``churn`` is the churn table, if the caller has it."""
    churn = churn_table(spark, tables_dir) if churn is None else churn
    viewing = watch_events(spark, tables_dir).agg(
        F.avg("label_next_episode").alias("rate"), F.count(F.lit(1)).alias("rows"))
    play = churn.agg(F.avg("churned").alias("rate"), F.count(F.lit(1)).alias("rows"))
    return (viewing.select(F.lit("viewing").alias("dataset"), F.lit("retention_rate").alias("metric"), "rate", "rows")
            .unionByName(play.select(F.lit("play").alias("dataset"), F.lit("churn_rate").alias("metric"),
                                     "rate", "rows")))


def pick_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The choices of both dashboards: every item's episodes and every player's id."""
    episodes = watch_events(spark, tables_dir).where(F.col("episode_number").isNotNull()).select(
        F.lit("episode").alias("list_name"), "item_id", F.col("episode_number").alias("choice"))
    players = P.play_events(play_records(spark, tables_dir)).select(
        F.lit("player").alias("list_name"), F.lit(None).cast("bigint").alias("item_id"), F.col("user_id").alias("choice"))
    return episodes.unionByName(players).distinct().orderBy("list_name", "item_id", "choice")
