"""Incremental versions of the retention, item, cohort and session jobs.

Each job reads its log as a stream (a folder receiving Parquet files, or
one file), processes whatever has arrived in micro-batches, keeps its
progress and state in a checkpoint folder and returns the current result.
A batch costs what its own rows and keys cost, however long the log has grown.
Rerunning a job resumes from the checkpoint: batches already committed are
neither lost nor applied twice. Late events carry no watermark: every row
counts whenever it arrives, as the batch jobs count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import play as P
from ..operators import sessions as D
from ..sources.tables import GAME_SESSIONS_SCHEMA, PLAY_RECORDS_SCHEMA, WATCH_EVENTS_SCHEMA, table_path
from .tables import instant, newest_rows, read_stream, stream_dir, wall_time, write_changes


def _paths(spark, tables_dir, name, source, checkpoint, output):
    if not (checkpoint and output):
        base = stream_dir(spark, tables_dir, name, source)
        checkpoint, output = checkpoint or f"{base}/checkpoint", output or f"{base}/state"
    return checkpoint, output


def streaming_retention_by_episode(spark: SparkSession, tables_dir: str, source: str | None = None,
                                   checkpoint: str | None = None, output: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Per-episode continuation kept current as viewing events arrive."""
    source = source or table_path(tables_dir, "watch_events")
    checkpoint, output = _paths(spark, tables_dir, "retention_by_episode", source, checkpoint, output)
    stream = read_stream(spark, source, WATCH_EVENTS_SCHEMA, max_files)
    counts = (stream.where(F.col("episode_number").isNotNull()).groupBy("episode_number")
              .agg(F.count(F.lit(1)).alias("events"), F.sum("label_next_episode").alias("continued")))
    current = newest_rows(write_changes(counts, f"{output}/episodes", f"{checkpoint}/episodes"), "episode_number")
    return current.select("episode_number", "events",
                          (F.col("continued") / F.col("events")).alias("continuation_rate"))


def streaming_item_stats(spark: SparkSession, tables_dir: str, source: str | None = None,
                         checkpoint: str | None = None, output: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Per-item events, exact distinct viewers and mean propensity.

    One query upserts the sums by ``item_id``. A second one lets each (item,
    viewer) pair through once, the first time it is seen; an item's viewers are
    its pairs. Both are keyed finely enough that a busy item fills no single task.
    """
    source = source or table_path(tables_dir, "watch_events")
    checkpoint, output = _paths(spark, tables_dir, "item_stats", source, checkpoint, output)
    stream = read_stream(spark, source, WATCH_EVENTS_SCHEMA, max_files)
    sums = stream.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("item_num_watch_events"), F.avg("p_continue").alias("item_mean_p_continue"))
    pairs = stream.where(F.col("user_id").isNotNull()).select("item_id", "user_id").dropDuplicates()
    items = newest_rows(write_changes(sums, f"{output}/items", f"{checkpoint}/items"), "item_id")
    viewers = (write_changes(pairs, f"{output}/pairs", f"{checkpoint}/pairs", "append")
               .groupBy("item_id").agg(F.count(F.lit(1)).alias("item_num_users")))
    return items.join(viewers, "item_id", "left").select(
        "item_id", "item_num_watch_events", F.coalesce("item_num_users", F.lit(0)).alias("item_num_users"),
        "item_mean_p_continue")


def streaming_cohort_activity(spark: SparkSession, tables_dir: str, source: str | None = None,
                              checkpoint: str | None = None, output: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Cohort activity kept current as events stream in.

    Each viewer's first event time is state, and every time at which a viewer
    watched is kept once. Days are counted from the newest first time when the
    result is read, so a late event that precedes a viewer's known first one
    moves the viewer, with all earlier activity, to another cohort.
    """
    source = source or table_path(tables_dir, "watch_events")
    checkpoint, output = _paths(spark, tables_dir, "cohort_activity", source, checkpoint, output)
    stream = (read_stream(spark, source, WATCH_EVENTS_SCHEMA, max_files)
              .where(F.col("user_id").isNotNull()).select("user_id", "watch_start_time"))
    starts = stream.groupBy("user_id").agg(F.min("watch_start_time").alias("first_watch"))
    firsts = newest_rows(write_changes(starts, f"{output}/firsts", f"{checkpoint}/firsts"), "user_id")
    times = write_changes(stream.dropDuplicates(), f"{output}/times", f"{checkpoint}/times", "append")
    cohort = F.to_date("first_watch").alias("cohort_date")
    day = F.timestamp_diff("DAY", F.col("first_watch"), F.col("watch_start_time")).alias("days_since_first")
    active = (times.join(firsts, "user_id").select("user_id", cohort, day).distinct()
              .groupBy("cohort_date", "days_since_first").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = firsts.groupBy(cohort).agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_date").select(
        "cohort_date", "days_since_first", "active_users", "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("survival_rate"))


def streaming_play_sessions(spark: SparkSession, tables_dir: str, source: str | None = None,
                            checkpoint: str | None = None, output: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Ingest the play log as a stream and upsert the totals and record counts
    of each (player, game) into the sessions table."""
    source = source or table_path(tables_dir, "play_records")
    checkpoint, output = _paths(spark, tables_dir, "play_sessions", source, checkpoint, output)
    stream = read_stream(spark, source, PLAY_RECORDS_SCHEMA, max_files)
    changes = write_changes(P.play_ingestion(stream), f"{output}/sessions", f"{checkpoint}/sessions")
    return newest_rows(changes, "user_id", "game_name")


def streaming_player_status(spark: SparkSession, tables_dir: str, source: str | None = None,
                            checkpoint: str | None = None, output: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Each player's first and last session, totals and latest game.

    A session that is delivered again, however late, is recognized by its id and
    changes nothing. Of sessions that start together the larger id is the latest.
    """
    source = source or table_path(tables_dir, "game_sessions")
    checkpoint, output = _paths(spark, tables_dir, "player_status", source, checkpoint, output)
    stream = read_stream(spark, source, GAME_SESSIONS_SCHEMA, max_files)
    status = D.known_sessions(stream).groupBy("user_id").agg(
        F.min("started_at").alias("first_session_at"), F.count(F.lit(1)).alias("sessions"),
        F.sum("hours_played").alias("hours"),
        F.max(F.struct("started_at", "session_id", "game_name")).alias("latest"))
    current = newest_rows(write_changes(status, f"{output}/players", f"{checkpoint}/players"), "user_id")
    return current.select(
        "user_id", "first_session_at", F.col("latest.started_at").alias("last_session_at"), "sessions",
        F.round("hours", P.TOTAL_DECIMALS).alias("total_playtime_value"), F.col("latest.game_name").alias("last_game"))


#: A session logged later than this after its start joins no spell.
MAX_DELAY_HOURS = 168
#: Groups that carry the log's time to the spells; see ``streaming_play_spells``.
CLOCKS = 64


def streaming_play_spells(spark: SparkSession, tables_dir: str, source: str | None = None,
                          checkpoint: str | None = None, output: str | None = None,
                          max_files: int | None = None, away_days: int = D.AWAY_DAYS) -> DataFrame:
    """Each player's active spell, put out once, when no accepted session can extend it.

    Spells are session windows over the start times. Their watermark follows the
    time at which rows are logged, whoever they belong to: each row also sends its
    ``logged_at`` as a session of one of a few clocks, which are left out of
    the result. A spell is closed when the log has gone on for its gap and the allowed delay;
    its state is dropped then. Sessions that arrive later than that delay go to the table
    ``late`` beside the spells, once each. Rows are expected in the order in which they were logged.
    """
    source = source or table_path(tables_dir, "game_sessions")
    checkpoint, output = _paths(spark, tables_dir, "play_spells", source, checkpoint, output)
    rows = read_stream(spark, source, GAME_SESSIONS_SCHEMA, max_files)
    late = F.col("logged_at") > F.timestamp_add("HOUR", F.lit(MAX_DELAY_HOURS), F.col("started_at"))
    # a millisecond, the unit of watermarks, turns "at least" into "more than"
    delay = f"{MAX_DELAY_HOURS} hours 1 millisecond"

    write_changes(rows.where(F.col("user_id").isNotNull() & late).withColumn("_logged", instant("logged_at"))
                  .withWatermark("_logged", delay).dropDuplicatesWithinWatermark(["session_id"]).drop("_logged"),
                  f"{output}/late", f"{checkpoint}/late", "append")

    played = F.when(F.col("user_id").isNotNull() & ~late, F.struct(
        "user_id", F.lit(None).cast("int").alias("clock"), "session_id", instant("started_at").alias("at"),
        D.finite_hours("hours_played").alias("hours")))
    clock = F.struct(F.lit(None).cast("bigint").alias("user_id"), F.pmod(F.hash("session_id"), F.lit(CLOCKS)).alias("clock"),
                     "session_id", instant("logged_at").alias("at"), F.lit(0.0).alias("hours"))
    sessions = (rows.select(F.explode(F.array_compact(F.array(played, clock))).alias("s")).select("s.*")
                .withWatermark("at", delay).dropDuplicatesWithinWatermark(["session_id", "clock"]))
    # a session that starts right at a window's end would still join it
    gap = f"{24 * away_days * 3_600_000_000 - 1} microseconds"
    spells = sessions.groupBy(F.session_window("at", gap), "user_id", "clock").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("sessions"), F.sum("hours").alias("hours"))
    closed = write_changes(spells.drop("session_window"), f"{output}/spells", f"{checkpoint}/spells", "append")
    return closed.where(F.col("user_id").isNotNull()).select(
        "user_id", wall_time("first").alias("first_session_at"), wall_time("last").alias("last_session_at"), "sessions",
        F.round("hours", P.TOTAL_DECIMALS).alias("total_playtime_value"))
