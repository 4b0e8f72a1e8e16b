"""Play-log operators: ingestion, per-player features, churn label, tiers.

The raw log has one row per store record (``play`` or ``purchase``), no
timestamps and free-text hours. A player's "sessions" are the number of
play records, not time-gap sessions. Per (player, game) totals are built
first and then rolled up per player; both are hash aggregations with a
map-side step, so a game or player holding a large share of the log is
combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import TIER_LABELS, label_of, lenient_number, parse_decimal
from ..session import checkpointed
from .ordering import running_totals
from .stats import box_stats, exact_quantiles, quantile_edges, rank_by_edges

CHURN_FEATURES = ["total_playtime_value", "sessions", "unique_games",
                  "avg_session_length", "playtime_per_game"]
TOTAL_DECIMALS = 6


def play_events(records: DataFrame) -> DataFrame:
    """Play records with a known player and a non-empty game name.

    The behavior must be exactly ``play``: ``Play`` or `` play`` are other
    values and are dropped.
    """
    return records.where(
        (F.col("behavior") == F.lit("play"))
        & F.col("user_id").isNotNull()
        & F.col("game_name").isNotNull()
        & (F.col("game_name") != F.lit("")))


def check_records(records: DataFrame) -> DataFrame:
    """Each record with its hours as a number and the first fault found, if any."""
    hours = parse_decimal("value")
    game = F.nullif("game_name", F.lit(""))
    reason = (F.when(F.col("user_id").isNull(), "missing_user").when(game.isNull(), "missing_game")
              .when(hours.isNull(), "bad_value"))
    return records.select("user_id", game.alias("game_name"), F.nullif("behavior", F.lit("")).alias("behavior"),
                          hours.alias("hours"), reason.alias("reason"))


def play_ingestion(records: DataFrame) -> DataFrame:
    """Per (player, game): summed hours (unparsable text counts 0) and record count."""
    plays = play_events(records).select("user_id", "game_name", lenient_number("value").alias("value"))
    return plays.groupBy("user_id", "game_name").agg(
        F.sum("value").alias("total_playtime_value"),
        F.count(F.lit(1)).alias("sessions"))


def user_totals(sessions: DataFrame) -> DataFrame:
    """Per player: total hours (rounded to 6 places so summation order cannot
    move a player across a cutoff), sessions, distinct games and two ratios."""
    totals = sessions.groupBy("user_id").agg(
        F.round(F.sum("total_playtime_value"), TOTAL_DECIMALS).alias("total_playtime_value"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("unique_games"))
    return totals.select(
        "user_id", "total_playtime_value", "sessions", "unique_games",
        (F.col("total_playtime_value") / F.greatest(F.col("sessions"), F.lit(1))).alias("avg_session_length"),
        (F.col("total_playtime_value") / F.greatest(F.col("unique_games"), F.lit(1))).alias("playtime_per_game"))


def churn_label(users: DataFrame, q: float = 0.2, column: str = "total_playtime_value") -> DataFrame:
    """``churned = 1`` when the total is at or below its interpolated q-quantile.

    Ties at the cutoff all churn, so the share can exceed ``q``.
    """
    cutoff = exact_quantiles(users, column, [q]).select("value").scalar()
    return users.withColumn("churned", (F.col(column) <= cutoff).cast("bigint"))


def churn_features(records: DataFrame, q: float = 0.2) -> DataFrame:
    """The per-player churn table: five features and the proxy churn label."""
    return churn_label(user_totals(play_ingestion(records)), q).select("user_id", *CHURN_FEATURES, "churned")


def tier_edges(churn: DataFrame) -> DataFrame:
    return quantile_edges(churn, "total_playtime_value", [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])


def with_tiers(players: DataFrame, population: DataFrame) -> DataFrame:
    """Add ``tier_rank`` and ``tier``: quintiles of the population's total
    playtime as right-closed bins, the first holding the minimum, so equal
    totals share a tier. Equal edges fail the job."""
    edges = tier_edges(population).select("edges").scalar()
    rank = rank_by_edges(F.col("total_playtime_value"), edges, 2, 4)
    return players.select("*", rank.alias("tier_rank"), label_of(rank, TIER_LABELS).alias("tier"))


def playtime_tiers(churn: DataFrame) -> DataFrame:
    """Each player's tier of total playtime."""
    return with_tiers(churn, churn).select("user_id", "total_playtime_value", "churned", "tier_rank", "tier")


def depth_box_by_tier(churn: DataFrame) -> DataFrame:
    """Box-plot statistics of sessions and games within each non-empty tier."""
    measures = with_tiers(churn, churn).select("tier_rank", "tier", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in ("sessions", "unique_games")])).alias("m")).select("tier_rank", "tier", "m.*")
    return box_stats(measures, "value", ["tier_rank", "tier", "measure"])


def tier_grid(spark: SparkSession) -> DataFrame:
    """The five tiers, so that empty tiers still get a row."""
    return spark.createDataFrame([(i, t) for i, t in enumerate(TIER_LABELS)], "tier_rank int, tier string")


def tier_counts(tiered: DataFrame) -> DataFrame:
    counts = tiered.groupBy("tier_rank").agg(F.count(F.lit(1)).alias("players"))
    return (tier_grid(tiered.sparkSession).join(F.broadcast(counts), "tier_rank", "left")
            .select("tier_rank", "tier", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"))
            .orderBy("tier_rank"))


def churn_by_tier(tiered: DataFrame) -> DataFrame:
    rates = tiered.groupBy("tier_rank").agg(F.avg("churned").alias("churn_rate"))
    return (tier_grid(tiered.sparkSession).join(F.broadcast(rates), "tier_rank", "left")
            .select("tier_rank", "tier", "churn_rate").orderBy("tier_rank"))


def tier_churn_crosstab(tiered: DataFrame) -> DataFrame:
    """Shares of not churned and churned players within each non-empty tier."""
    return (tiered.groupBy("tier_rank", "tier").agg(
        (F.sum(F.when(F.col("churned") == 0, 1).otherwise(0)) / F.count(F.lit(1))).alias("share_0"),
        (F.sum(F.when(F.col("churned") == 1, 1).otherwise(0)) / F.count(F.lit(1))).alias("share_1"))
        .orderBy("tier_rank"))


def tier_report(churn: DataFrame) -> DataFrame:
    """Per tier: size, churn rate and mean playtime, sessions and games."""
    stats = with_tiers(churn, churn).groupBy("tier_rank").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("churned").alias("churn_rate"),
        F.avg("total_playtime_value").alias("mean_playtime"),
        F.avg("sessions").alias("mean_sessions"),
        F.avg("unique_games").alias("mean_unique_games"))
    return (tier_grid(churn.sparkSession).join(F.broadcast(stats), "tier_rank", "left")
            .select("tier_rank", "tier", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
                    "churn_rate", "mean_playtime", "mean_sessions", "mean_unique_games")
            .orderBy("tier_rank"))


def player_profile(tiered: DataFrame, churn: DataFrame, user_id: int) -> DataFrame:
    """One player's five features as (feature, value) rows, with their tier."""
    one = (churn.where(F.col("user_id") == F.lit(user_id))
           .join(tiered.where(F.col("user_id") == F.lit(user_id)).select("user_id", "tier"), "user_id"))
    stacked = one.select("user_id", "tier", F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in CHURN_FEATURES
    ])).alias("pos", "s"))
    return stacked.orderBy("pos").select("user_id", "tier", "s.feature", "s.value")


def player_vs_population(churn: DataFrame) -> DataFrame:
    """Each player's five features beside the mean over all players, with the
    share of players whose value is no larger.

    Values are compared after rounding to 6 places. Players are counted per
    distinct value first, so only distinct values are put in order.
    """
    features = churn.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in CHURN_FEATURES
    ])).alias("s")).select("user_id", "s.*").withColumn("_value", F.round("value", TOTAL_DECIMALS))
    counts = checkpointed(features.groupBy("feature", "_value").agg(F.count(F.lit(1)).alias("players")))
    places = running_totals(counts, ["_value"], ["players"], ["feature"]).drop("players")
    whole = features.groupBy("feature").agg(F.avg("value").alias("population_mean"), F.count(F.lit(1)).alias("_all"))
    return (features.join(places, ["feature", "_value"]).join(F.broadcast(whole), "feature")  # five rows
            .select("user_id", "feature", "value", "population_mean",
                    (F.col("cum_players") / F.col("_all")).alias("percentile")))


def top_games(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent game names over every record, purchases included."""
    from .viewing import _ranked
    counts = (records.where(F.col("game_name").isNotNull() & (F.col("game_name") != F.lit("")))
              .groupBy("game_name").agg(F.count(F.lit(1)).alias("records")))
    return _ranked(counts, [F.desc("records"), F.asc("game_name")], n).select("rank", "game_name", "records")


def behavior_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("behavior").agg(F.count(F.lit(1)).alias("records"))


def playtime_quantiles(records: DataFrame, probs=(0.5, 0.75, 0.9, 0.95, 0.99)) -> DataFrame:
    """Quantiles of hours per play record, unparsable values left out."""
    vals = (records.where(F.col("behavior") == F.lit("play"))
            .select(parse_decimal("value").alias("value"))
            .where(F.col("value").isNotNull()))
    return exact_quantiles(vals, "value", list(probs)).orderBy("probability")


def play_overview(churn: DataFrame) -> DataFrame:
    """Players, (player, game) pairs and mean playtime."""
    return churn.agg(F.count(F.lit(1)).alias("players"),
                     F.sum("unique_games").cast("bigint").alias("user_game_pairs"),
                     F.avg("total_playtime_value").alias("mean_playtime"))


def class_balance(df: DataFrame, label: str, count_name: str) -> DataFrame:
    """Rows and share of each non-null label value."""
    total = df.where(F.col(label).isNotNull()).select(F.count(F.lit(1))).scalar()
    return (df.where(F.col(label).isNotNull()).groupBy(label)
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(label, count_name, (F.col(count_name) / total).alias("share")))
