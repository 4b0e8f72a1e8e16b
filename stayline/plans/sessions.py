"""Jobs over the dated play log. Each takes ``(spark, tables_dir)`` and reads
``game_sessions`` from ``tables_dir``; playtime tiers come from ``play_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import play as P
from ..operators import sessions as D
from ..operators import survival as L
from ..session import checkpointed
from ..sources.tables import game_sessions
from .play import churn_table


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.known_sessions(game_sessions(spark, tables_dir))


def play_activity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active players for every calendar date."""
    return D.activity_windows(_sessions(spark, tables_dir))


def player_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's active spells, parted by 30 or more days without play."""
    return D.player_spells(_sessions(spark, tables_dir))


def play_cohort_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort of players who play again exactly n days later."""
    return D.play_cohort_survival(_sessions(spark, tables_dir))


def inactivity_churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement up to a cutoff, and whether the player stays away for the 30 days after it."""
    return D.inactivity_features(_sessions(spark, tables_dir))


def _lapses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First spells of all players with their playtime tier, which is null for some."""
    tiers = P.playtime_tiers(churn_table(spark, tables_dir)).select("user_id", "tier")
    spells = checkpointed(player_spells(spark, tables_dir))
    return D.first_spells(spells).join(tiers, "user_id", "left")


def player_lapse_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of players who play on beyond each number of days, per playtime tier and
    for all, counting those who are still active until they were last seen."""
    every = _lapses(spark, tables_dir).withColumn("tier", F.explode(F.array_compact(F.array(F.lit("All"), "tier"))))
    return L.survival_curve(L.duration_counts(every, "tier", "duration_days", "lapsed"), "tier", "duration_days")


def tier_lapse_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-rank test of whether players of different playtime tiers lapse at different rates."""
    return L.log_rank_test(checkpointed(_lapses(spark, tables_dir)), "tier", "duration_days", "lapsed")


def frequent_game_sequences(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """The orders in which at least ``min_share`` of all players take up games."""
    named = game_sessions(spark, tables_dir).where("user_id IS NOT NULL AND game_name <> ''")
    taken_up = checkpointed(named.groupBy("user_id", "game_name").agg(F.min("started_at").alias("taken_up_at")))
    return H.frequent_sequences(taken_up, "user_id", "game_name", "taken_up_at", min_share).select(
        F.col("items").alias("games"), F.col("owners").alias("players"), "share")
