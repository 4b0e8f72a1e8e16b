"""Play-log jobs. Each takes ``(spark, tables_dir)`` and optional parameters,
reads ``play_records`` from ``tables_dir`` and returns a DataFrame.

Jobs that publish a table (sessions, churn dataset) write it below the
shared working folder (:func:`stayline.session.work_dir`), replacing any
earlier version, and return the written table; reading it back also cuts
the lineage, so later stages never recompute the ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import play as P
from ..operators import stats as S
from ..session import checkpointed, work_dir
from ..sources.files import read_play_log_csv
from ..sources.sinks import write_table
from ..sources.tables import play_records
from .params import median_player


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_records(spark, tables_dir)


def churn_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-player churn table, materialized once for the job.

    Players' totals feed several quantiles (the churn cutoff, tier edges,
    box statistics); the totals are checkpointed before the cutoff and the
    labelled table once more, so each quantile scans a small written table.
    """
    users = checkpointed(P.user_totals(P.play_ingestion(_records(spark, tables_dir))))
    return checkpointed(P.churn_label(users).select("user_id", *P.CHURN_FEATURES, "churned"))


def play_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (player, game) hours and record counts, written as the sessions table."""
    path = work_dir(spark, tables_dir, "play", "sessions")
    write_table(P.play_ingestion(_records(spark, tables_dir)), path)
    return spark.read.parquet(path)


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five features and the proxy churn label per player, written as the churn dataset."""
    path = work_dir(spark, tables_dir, "play", "churn_dataset")
    write_table(churn_table(spark, tables_dir), path)
    return spark.read.parquet(path)


def player_vs_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's features against the population's mean and ranks."""
    return P.player_vs_population(checkpointed(P.user_totals(P.play_ingestion(_records(spark, tables_dir)))))


def import_play_log(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a headerless CSV play log, write its sound records to a clean table
    and the others with a reason to a quarantine table, and return both."""
    checked = P.check_records(read_play_log_csv(spark, csv_path))
    clean, quarantine = (work_dir(spark, csv_path, "play", name) for name in ("clean_records", "quarantined_records"))
    write_table(checked.where(F.col("reason").isNull()), clean)
    write_table(checked.where(F.col("reason").isNotNull()), quarantine)
    return spark.read.parquet(clean, quarantine)


def play_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, player-game pairs and mean playtime."""
    return P.play_overview(churn_table(spark, tables_dir))


def playtime_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's quintile tier of total playtime."""
    return P.playtime_tiers(churn_table(spark, tables_dir))


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per tier, empty tiers included."""
    return P.tier_counts(P.playtime_tiers(churn_table(spark, tables_dir)))


def churn_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per tier."""
    return P.churn_by_tier(P.playtime_tiers(churn_table(spark, tables_dir)))


def tier_churn_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of retained and churned players within each non-empty tier."""
    return P.tier_churn_crosstab(P.playtime_tiers(churn_table(spark, tables_dir)))


def tier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier: size, churn rate and mean features."""
    return P.tier_report(churn_table(spark, tables_dir))


def depth_box_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of sessions and games per non-empty tier."""
    return P.depth_box_by_tier(churn_table(spark, tables_dir))


def player_profile(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    """One player's features and tier as rows (default: a median player)."""
    churn = churn_table(spark, tables_dir)
    user_id = median_player(churn) if user_id is None else user_id
    return P.player_profile(P.playtime_tiers(churn), churn, user_id)


def top_games(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Most frequent game names over all records."""
    return P.top_games(_records(spark, tables_dir), n)


def behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each behavior text, null included."""
    return P.behavior_counts(_records(spark, tables_dir))


def play_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column type and non-null count of the raw log."""
    return S.table_profile(_records(spark, tables_dir))


def player_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of each churn feature over players."""
    return S.describe_numeric(churn_table(spark, tables_dir), P.CHURN_FEATURES + ["churned"]) \
        .withColumnRenamed("count", "count")


def playtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper quantiles of hours per play record."""
    return P.playtime_quantiles(_records(spark, tables_dir))


def churn_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players and share per churn class."""
    return P.class_balance(churn_table(spark, tables_dir), "churned", "players")


def playtime_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of total playtime per player."""
    return S.equal_width_histogram(churn_table(spark, tables_dir), "total_playtime_value", bins,
                                   "players", closed="left")


def playtime_box_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of total playtime per non-empty tier."""
    tiered = P.playtime_tiers(churn_table(spark, tables_dir))
    box = S.box_stats(tiered, "total_playtime_value", ["tier_rank", "tier"])
    return box.select("tier_rank", "tier", "players", "q1", "median", "q3",
                      "whisker_low", "whisker_high", "outliers").orderBy("tier_rank")


def playtime_box_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of total playtime for churned and retained players."""
    box = S.box_stats(churn_table(spark, tables_dir), "total_playtime_value", ["churned"])
    return box.select("churned", "players", "q1", "median", "q3",
                      "whisker_low", "whisker_high", "outliers").orderBy("churned")


def approx_playtime_quantiles(spark: SparkSession, tables_dir: str,
                              probs=(0.2, 0.4, 0.5, 0.6, 0.8, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of total playtime per player.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    so the cost stays flat for any number of players; each value is an
    actual total whose rank is within ``n / accuracy`` of ``q n``.
    """
    totals = P.user_totals(P.play_ingestion(_records(spark, tables_dir)))
    qs = totals.agg(F.percentile_approx("total_playtime_value", list(probs), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("probability"),
        F.col("value").cast("double").alias("value"))


def approx_top_games(spark: SparkSession, tables_dir: str, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """Most frequent games of a very large log, with their approximate counts.

    A frequent-items sketch of at most ``tracked`` names per task replaces the
    shuffle of every distinct name. A count is off by less than 4 rows in
    ``tracked``, 0.04% at the default, so no game above 1% can be missed.
    """
    names = _records(spark, tables_dir).where("game_name <> ''").select("game_name")
    top = names.agg(F.expr(f"approx_top_k(game_name, {int(n)}, {int(tracked)})").alias("top")).select(F.explode("top").alias("t"))
    order = Window.orderBy(F.desc("t.count"), F.asc("t.item"))  # at most n rows
    return top.select(F.row_number().over(order).alias("rank"), F.col("t.item").alias("game_name"),
                      F.col("t.count").alias("records")).orderBy("rank")
