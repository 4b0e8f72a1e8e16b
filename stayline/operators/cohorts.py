"""Viewer cohorts: first-viewing dates, activity by day and survival.

A viewer's cohort is the calendar date of their earliest event. Day numbers
count whole 24-hour periods since that first event (23:00 to 01:00 the next
day is day 0). The first-event time comes from a per-viewer aggregate joined
back on ``user_id`` rather than a window over each viewer: a join lets AQE
split a viewer with an outsized share of the log across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_watch(logs: DataFrame) -> DataFrame:
    """One row per known viewer: the earliest ``watch_start_time``."""
    return (logs.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("watch_start_time").alias("first_watch")))


def viewer_cohorts(logs: DataFrame) -> DataFrame:
    """Each known viewer's row tagged with cohort date and days since first event."""
    firsts = first_watch(logs)
    rows = logs.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "watch_start_time")
    return rows.join(firsts, "user_id").select(
        "event_id", "user_id", "first_watch",
        F.to_date("first_watch").alias("cohort_date"),
        F.timestamp_diff("DAY", F.col("first_watch"), F.col("watch_start_time")).cast("bigint")
        .alias("days_since_first"))


def cohort_sizes_from_firsts(firsts: DataFrame) -> DataFrame:
    return (firsts.groupBy(F.to_date("first_watch").alias("cohort_date"))
            .agg(F.count(F.lit(1)).alias("cohort_size")))


def cohort_sizes(logs: DataFrame) -> DataFrame:
    """Viewers per cohort date; every viewer is in exactly one cohort."""
    return cohort_sizes_from_firsts(first_watch(logs))


def cohort_active_users(cohorted: DataFrame) -> DataFrame:
    """Distinct viewers per (cohort_date, days_since_first) with activity."""
    return (cohorted.select("user_id", "cohort_date", "days_since_first").distinct()
            .groupBy("cohort_date", "days_since_first")
            .agg(F.count(F.lit(1)).alias("active_users")))


def cohort_survival(logs: DataFrame) -> DataFrame:
    """Share of each cohort active exactly n days after its first viewing.

    Activity on day n, not survival up to it: the rate can rise again.
    """
    active = cohort_active_users(viewer_cohorts(logs))
    sizes = cohort_sizes(logs)
    return active.join(sizes, "cohort_date", "left").select(
        "cohort_date", "days_since_first", "active_users", "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("survival_rate"))


def survival_by_group(logs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """:func:`cohort_survival` within each ``group`` of viewers; ``groups`` has
    one row per viewer, and viewers without one are left out."""
    days = (viewer_cohorts(logs).select("user_id", "cohort_date", "days_since_first").distinct()
            .join(groups, "user_id"))
    active = days.groupBy("cohort_date", group, "days_since_first").agg(F.count(F.lit(1)).alias("active_users"))
    # everyone is active on day 0
    sizes = active.where("days_since_first = 0").select("cohort_date", group, F.col("active_users").alias("cohort_size"))
    return active.join(sizes, ["cohort_date", group]).select(
        "cohort_date", group, "days_since_first", "active_users", "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("survival_rate"))


def cohort_date_list(logs: DataFrame) -> DataFrame:
    return cohort_sizes(logs).select("cohort_date").orderBy("cohort_date")


def select_cohorts(survival: DataFrame, dates=None, earliest: int = 3) -> DataFrame:
    """Survival rows of the given cohort dates, by default the earliest three."""
    if dates is not None:
        chosen = F.col("cohort_date").isin([F.lit(d).cast("date") for d in dates])
        return survival.where(chosen)
    firsts = survival.select("cohort_date").distinct().orderBy("cohort_date").limit(earliest)
    return survival.join(F.broadcast(firsts), "cohort_date", "left_semi")
