"""Operators over dated play sessions: activity, spells and absence.

A player may hold any share of the log, so sessions are first combined per
player and calendar day (map-side); windows then run over a player's days, of
which there are no more than the log has dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cohorts import cohort_survival
from .play import TOTAL_DECIMALS

AWAY_DAYS = 30


def finite_hours(column: str) -> Column:
    """Hours played; missing and non-finite ones count 0."""
    finite = F.abs(column) < F.lit(float("inf"))  # false for NaN too, which sorts above infinity
    return F.when(finite, F.col(column)).otherwise(0.0)


def known_sessions(rows: DataFrame) -> DataFrame:
    """One row per session of a known player; repeated deliveries go. Missing
    and non-finite hours count 0."""
    return (rows.where(F.col("user_id").isNotNull()).dropDuplicates(["session_id"])
            .withColumn("hours_played", finite_hours("hours_played")))


def activity_windows(sessions: DataFrame, days=(1, 7, 30)) -> DataFrame:
    """Sessions and distinct players of every calendar date, over the trailing
    1, 7 and 30 days.

    A day of play keeps a player active until the window's length has passed or
    the next day of play takes over, so each player adds one at the start of such a
    stretch and takes one away after its end. Summed over the calendar, these
    changes count every player once per window.
    """
    day = F.to_date("started_at").alias("activity_date")
    played = sessions.groupBy("user_id", day).agg(F.count(F.lit(1)).alias("sessions"))
    following = F.lead("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date"))
    played = played.withColumn("_next", following)

    def change(on, sessions_, size, by):
        return F.struct(on.alias("activity_date"), sessions_.alias("sessions"), *[
            F.lit(by if d == size else 0).alias(f"active_{d}d") for d in days])
    none = F.lit(0).cast("bigint")
    changes = [change(F.col("activity_date"), F.col("sessions"), None, 0)]
    for d in days:
        changes += [change(F.col("activity_date"), none, d, 1),
                    change(F.least(F.date_add("activity_date", d), F.col("_next")), none, d, -1)]
    measures = ["sessions", *[f"active_{d}d" for d in days]]
    by_date = (played.select(F.explode(F.array(*changes)).alias("c")).select("c.*")
               .groupBy("activity_date").agg(*[F.sum(m).alias(m) for m in measures]))
    calendar = played.agg(F.min("activity_date").alias("a"), F.max("activity_date").alias("b")) \
        .where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("activity_date"))
    so_far = Window.orderBy("activity_date")  # one row per calendar date
    return calendar.join(by_date, "activity_date", "left").select(
        "activity_date", F.coalesce("sessions", F.lit(0)).alias("sessions"),
        *[F.coalesce(F.sum(f"active_{d}d").over(so_far), F.lit(0)).alias(f"active_{d}d") for d in days])


def player_spells(sessions: DataFrame, away_days: int = AWAY_DAYS) -> DataFrame:
    """A player's active spells, parted by ``away_days`` or more without a
    session, numbered from 1 in time order."""
    by_day = sessions.groupBy("user_id", F.to_date("started_at").alias("_day")).agg(
        F.min("started_at").alias("_first"), F.max("started_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.sum("hours_played").alias("_hours"))
    order = Window.partitionBy("user_id").orderBy("_day")
    idle = F.timestamp_diff("DAY", F.lag("_last").over(order), F.col("_first"))
    opened = by_day.withColumn("_idle", idle).withColumn(
        "spell", 1 + F.sum((F.coalesce("_idle", F.lit(0)) >= away_days).cast("int")).over(order))
    return opened.groupBy("user_id", F.col("spell").cast("int").alias("spell")).agg(
        F.min("_first").alias("first_session_at"), F.max("_last").alias("last_session_at"),
        F.sum("_n").alias("sessions"), F.round(F.sum("_hours"), TOTAL_DECIMALS).alias("total_playtime_value"),
        F.min_by("_idle", "_day").alias("idle_days_before"))


def first_spells(spells: DataFrame, away_days: int = AWAY_DAYS) -> DataFrame:
    """How long each player's first spell lasted, and whether it has ended.

    It has if another spell follows, or if the log goes on for ``away_days``
    without the player. ``lapsed`` is 0 for those who may still play.
    """
    log_end = spells.agg(F.max("last_session_at")).scalar()
    first = F.min_by(F.struct("first_session_at", "last_session_at"), "spell").alias("first")
    away = F.timestamp_diff("HOUR", F.col("first.last_session_at"), log_end) >= 24 * away_days
    return spells.groupBy("user_id").agg(first, F.max("spell").alias("spells")).select(
        "user_id", F.timestamp_diff("DAY", F.col("first.first_session_at"), F.col("first.last_session_at")).alias("duration_days"),
        ((F.col("spells") > 1) | away).cast("bigint").alias("lapsed"))


def play_cohort_survival(sessions: DataFrame) -> DataFrame:
    """Share of each cohort of players who play exactly n days after their first session."""
    log = sessions.select(F.col("session_id").alias("event_id"), "user_id",
                          F.col("started_at").alias("watch_start_time"))
    return cohort_survival(log).withColumnRenamed("active_users", "active_players")


INACTIVITY_FEATURES = ["total_playtime_value", "sessions", "unique_games",
                       "avg_session_length", "playtime_per_game", "idle_days"]


def inactivity_cutoff(sessions: DataFrame, away_days: int = AWAY_DAYS) -> Column:
    """The time ``away_days`` before the log's last session."""
    return sessions.agg(F.max("started_at") - F.make_dt_interval(F.lit(away_days))).scalar()


def inactivity_features(sessions: DataFrame, away_days: int = AWAY_DAYS, cutoff: Column | None = None) -> DataFrame:
    """Per player: engagement up to the cutoff, and ``churned``, 1 when no
    session follows it. The cutoff is ``away_days`` before the last session unless it is given."""
    cutoff = inactivity_cutoff(sessions, away_days) if cutoff is None else cutoff
    before = F.col("started_at") <= cutoff
    named = F.col("game_name").isNotNull() & (F.col("game_name") != "")
    # per game first, so that the distinct count of a busy player is spread
    by_game = sessions.withColumn("_before", before).groupBy("user_id", "game_name").agg(
        F.count_if("_before").alias("_n"), F.count_if(~F.col("_before")).alias("_after"),
        F.sum(F.when(F.col("_before"), F.col("hours_played"))).alias("_hours"),
        F.max(F.when(F.col("_before"), F.col("started_at"))).alias("_last"))
    players = by_game.groupBy("user_id").agg(
        F.round(F.sum("_hours"), TOTAL_DECIMALS).alias("total_playtime_value"), F.sum("_n").alias("sessions"),
        F.count_if(named & (F.col("_n") > 0)).alias("unique_games"),
        F.max("_last").alias("_last"), F.sum("_after").alias("_after")).where("sessions > 0")
    total = F.col("total_playtime_value")
    return players.select(
        "user_id", "total_playtime_value", "sessions", "unique_games",
        (total / F.col("sessions")).alias("avg_session_length"),
        (total / F.greatest("unique_games", F.lit(1))).alias("playtime_per_game"),
        F.timestamp_diff("DAY", F.col("_last"), cutoff).alias("idle_days"),
        (F.col("_after") == 0).cast("bigint").alias("churned"))
