"""The next-episode modeling table and the checks that guard it.

Each kept viewing event gets item-level aggregates and the viewer's prior
history. Item aggregates come from a per-item table joined back on
``item_id`` (AQE broadcasts it when small and splits a hot item's join
partition when not). The history features are running counts and means
over each viewer's rows ordered by (watch_start_time, event_id), taken over
ranges of rows, so a viewer with any number of events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import ROWS_PER_RANGE, running_totals
from .viewing import item_stats

REQUIRED = ["user_id", "episode_number", "watch_time_sec", "completed_fraction", "engagement_level"]

FEATURES = ["episode_number", "watch_time_sec", "completed_fraction", "engagement_level",
            "item_num_watch_events", "item_num_users", "item_mean_p_continue",
            "user_prev_episodes", "user_prev_episodes_this_item", "user_prev_cont_rate"]

ID_COLUMNS = ["event_id", "user_id", "item_id", "item_title", "watch_start_time", "label_next_episode"]

LABEL = "label_next_episode"


def _history_counts() -> dict:
    """What an event adds to its viewer's history."""
    return {"_one": F.lit(1).cast("bigint"), "_continued": F.coalesce(F.col(LABEL), F.lit(0)),
            "_labelled": F.col(LABEL).isNotNull().cast("bigint")}


def complete_rows(logs: DataFrame) -> DataFrame:
    """Rows whose required feature inputs are all present."""
    cond = None
    for c in REQUIRED:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return logs.where(cond)


def incomplete_rows(logs: DataFrame) -> DataFrame:
    """Rows missing at least one required input, with the first missing column."""
    reason = None
    for c in REQUIRED:
        reason = (F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) if reason is None
                  else reason.when(F.col(c).isNull(), F.lit(f"missing_{c}")))
    return logs.withColumn("reason", reason).where(F.col("reason").isNotNull())


def viewer_history(rows: DataFrame, before: DataFrame | None = None,
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add each viewer's earlier events, those of the same item and their mean label,
    which is null where there is none.

    ``before`` may hold totals (:func:`history_totals`) of events that precede all
    ``rows`` of their viewer. They count as earlier events without being returned.
    """
    counts = _history_counts()
    counted = rows.withColumns({"_place": F.lit(1), **counts})
    if before is not None:
        counted = counted.unionByName(before.groupBy("user_id").agg(
            F.lit(0).alias("_place"), *[F.sum(c).alias(c) for c in counts]), allowMissingColumns=True)
    order = ["_place", "watch_start_time", "event_id"]
    by_user = running_totals(counted, order, list(counts), ["user_id"], inclusive=False,
                             rows_per_range=rows_per_range).where("_place = 1")
    history = by_user.select(*rows.columns, "_place", "_one", F.col("cum__one").alias("user_prev_episodes"),
                             F.try_divide("cum__continued", "cum__labelled").alias("user_prev_cont_rate"))
    if before is not None:
        history = history.unionByName(before.select("user_id", "item_id", F.lit(0).alias("_place"), "_one"),
                                      allowMissingColumns=True)
    # Copies of a re-delivered event tie on (time, event_id). The viewer's count breaks
    # the tie, so both counts number the copies in the same order.
    by_item = running_totals(history, [*order, "user_prev_episodes"], ["_one"], ["user_id", "item_id"],
                             inclusive=False, rows_per_range=rows_per_range).where("_place = 1")
    return by_item.withColumnRenamed("cum__one", "user_prev_episodes_this_item").drop("_place", "_one")


def history_totals(events: DataFrame) -> DataFrame:
    """What :func:`viewer_history` needs to know of earlier events, per viewer and item."""
    counts = _history_counts()
    return events.withColumns(counts).groupBy("user_id", "item_id").agg(*[F.sum(c).alias(c) for c in counts])


def continuation_dataset(logs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Identifying columns, the label and the ten features, one row per kept row.

    The first event of a viewer has no history; its prior continuation rate
    is the mean label over all kept rows.
    """
    kept = complete_rows(logs)
    mean_label = kept.agg(F.avg(LABEL)).first()[0]
    history = viewer_history(kept.select(*ID_COLUMNS, *FEATURES[:4]), rows_per_range=rows_per_range)
    return (history.withColumn("user_prev_cont_rate", F.coalesce("user_prev_cont_rate", F.lit(mean_label).cast("double")))
            .join(item_stats(kept), "item_id", "left").select(*ID_COLUMNS, *FEATURES))


VALIDATION_REASONS = ["missing_user", "bad_episode", "missing_watch_time", "bad_fraction", "missing_engagement"]


def validation_reason():
    """The first failed check of a viewing event, or NULL when it passes."""
    return (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(F.col("episode_number").isNull() | (F.col("episode_number") < 1), F.lit("bad_episode"))
            .when(F.col("watch_time_sec").isNull(), F.lit("missing_watch_time"))
            .when(F.col("completed_fraction").isNull() | (F.col("completed_fraction") < 0)
                  | (F.col("completed_fraction") > 1), F.lit("bad_fraction"))
            .when(F.col("engagement_level").isNull(), F.lit("missing_engagement")))
