"""Features of viewing events that see nothing but the past.

An event is earlier than another one if it started before it; events that start
together don't see each other. Counts are therefore taken over distinct start times
first, and each event then reads those of its own time. No group is held in one task,
however many events an item or a viewer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .features import FEATURES, ID_COLUMNS, LABEL, complete_rows
from .ordering import ROWS_PER_RANGE, running_totals

TIME = "watch_start_time"

PAST_FEATURES = [*FEATURES[:4], "item_prev_events", "item_prev_users", "item_prev_cont_rate",
                 "user_prev_episodes", "user_prev_episodes_this_item", "user_prev_cont_rate"]


def past_only_dataset(logs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One row per complete event with what its item and its viewer did before it.

    Rows with the same ``event_id`` are copies and count once. The rate of an item or a
    viewer without earlier events is that of all earlier events, and null if there are none.
    """
    columns = [c for c in ID_COLUMNS if c != "item_title"] + FEATURES[:4]
    events = checkpointed(complete_rows(logs).select(*columns).dropDuplicates(["event_id"]))

    def before(moments: DataFrame, group: list[str], *extra: str) -> DataFrame:
        values = ["events", "continued", "labelled", *extra]
        sums = moments.groupBy(*group, TIME).agg(*[F.sum(v).alias(v) for v in values])
        return running_totals(checkpointed(sums), [TIME], values, group, inclusive=False, prefix="before_",
                              rows_per_range=rows_per_range)

    single = events.select("user_id", "item_id", TIME, F.lit(1).cast("bigint").alias("events"),
                           F.coalesce(LABEL, F.lit(0)).alias("continued"),
                           F.col(LABEL).isNotNull().cast("bigint").alias("labelled"))
    pairs = checkpointed(before(single, ["user_id", "item_id"]).withColumn(
        "viewers", (F.col("before_events") == 0).cast("bigint")))  # a viewer is new to an item once
    past = pairs.select("user_id", "item_id", TIME, F.col("before_events").alias("user_prev_episodes_this_item"))
    rate = F.try_divide("before_continued", "before_labelled")
    item = before(pairs, ["item_id"], "viewers").select(
        "item_id", TIME, F.col("before_events").alias("item_prev_events"),
        F.col("before_viewers").alias("item_prev_users"), rate.alias("item_prev_cont_rate"))
    user = before(pairs, ["user_id"]).select(
        "user_id", TIME, F.col("before_events").alias("user_prev_episodes"), rate.alias("user_prev_cont_rate"))
    overall = before(pairs, []).select(TIME, rate.alias("_overall"))

    # the past is put together per moment first, so the events' own columns are sent around once
    rates = {c: F.coalesce(c, "_overall") for c in ("item_prev_cont_rate", "user_prev_cont_rate")}
    moments = (overall.join(item, TIME).withColumn("item_prev_cont_rate", rates["item_prev_cont_rate"])
               .join(past, ["item_id", TIME]).join(user, ["user_id", TIME]).withColumns(rates).drop("_overall"))
    return events.join(moments, ["user_id", "item_id", TIME]).select(*columns[:-4], *PAST_FEATURES)
