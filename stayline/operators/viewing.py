"""Viewing-log operators: retention curves, depth, reach and leaderboards.

Input is a viewing log with the ``watch_events`` columns. Rows are never
deduplicated here: a re-delivered event counts each time it appears, as the
log states it. Grouping drops rows whose group key is null unless a
function says otherwise. All aggregations are hash aggregations with a
partial (map-side) step, so a hot item is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import baseline_continuation


def retention_by_episode(logs: DataFrame) -> DataFrame:
    """Chance of continuing after each episode number, given it was reached.

    Not cumulative: each episode number stands alone.
    """
    return (logs.where(F.col("episode_number").isNotNull())
            .groupBy("episode_number")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("label_next_episode").alias("continuation_rate")))


def baseline_vs_observed(logs: DataFrame) -> DataFrame:
    """Observed continuation per episode beside the mean expectation of the
    fixed base curve scaled by each viewer's engagement."""
    return (logs.where(F.col("episode_number").isNotNull())
            .groupBy("episode_number")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("label_next_episode").alias("observed_rate"),
                 F.avg(baseline_continuation()).alias("expected_rate")))


def item_stats(logs: DataFrame) -> DataFrame:
    """Per item: all its rows, its distinct known viewers and the mean
    continuation propensity."""
    return logs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("item_num_watch_events"),
        F.countDistinct("user_id").alias("item_num_users"),
        F.avg("p_continue").alias("item_mean_p_continue"))


def viewing_overview(logs: DataFrame) -> DataFrame:
    """Headline size of the log: events, viewers, items, episode and time ranges.

    Each distinct count is its own scalar subquery over a pruned scan, so no
    row is expanded once per distinct aggregate.
    """
    viewers = logs.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .select(F.count(F.lit(1))).scalar()
    items = logs.select("item_id").distinct().select(F.count("item_id")).scalar()
    return logs.agg(
        F.count(F.lit(1)).alias("events"),
        F.min("episode_number").alias("min_episode"),
        F.max("episode_number").alias("max_episode"),
        F.min("watch_start_time").alias("first_watch"),
        F.max("watch_start_time").alias("last_watch"),
    ).select("events", viewers.alias("viewers"), items.alias("items"),
             "min_episode", "max_episode", "first_watch", "last_watch")


def binge_depth(logs: DataFrame) -> DataFrame:
    """Highest episode each known viewer reached in each item."""
    return (logs.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "item_id")
            .agg(F.max("episode_number").alias("max_episode")))


def completion_funnel(depth: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per item, how many of its viewers reached each quarter of its episodes.

    Viewers are counted per item and depth before the join, so an item brings at
    most one row per depth. Items without a positive episode count are left out.
    """
    known = catalog.where("episodes > 0").select("item_id", "episodes")
    counted = (depth.where(F.col("max_episode").isNotNull())
               .groupBy("item_id", "max_episode").agg(F.count(F.lit(1)).alias("viewers")).join(known, "item_id"))
    quarters = counted.select("*", F.explode(F.array(*[F.lit(q) for q in (1, 2, 3, 4)])).alias("quarter"))
    reached = F.when(F.col("max_episode") * 4 >= F.col("quarter") * F.col("episodes"), F.col("viewers")).otherwise(0)
    return (quarters.groupBy("item_id", "quarter", "episodes")
            .agg(F.sum("viewers").alias("viewers_started"), F.sum(reached).alias("viewers_reached"))
            .withColumn("share", F.col("viewers_reached") / F.col("viewers_started")))


def binge_depth_distribution(depth: DataFrame) -> DataFrame:
    """Number of (viewer, item) pairs stopping at each depth."""
    return (depth.where(F.col("max_episode").isNotNull())
            .groupBy("max_episode").agg(F.count(F.lit(1)).alias("pairs")))


def episodes_per_viewer(logs: DataFrame) -> DataFrame:
    """Rows with an episode number per known viewer (repeats count)."""
    return (logs.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count("episode_number").alias("episodes_watched")))


def engagement_vs_volume(logs: DataFrame) -> DataFrame:
    """Each viewer's engagement level (largest known) beside episodes watched."""
    return (logs.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("engagement_level").alias("engagement_level"),
                 F.count("episode_number").alias("episodes_watched")))


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """Top ``n`` rows by ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` plans as a distributed top-k (each task keeps
    its best ``n``); the numbering window then sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_items(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most-viewed (item_id, item_title) pairs by rows with a known viewer."""
    pairs = (logs.where(F.col("item_title").isNotNull())
             .groupBy("item_id", "item_title")
             .agg(F.count("user_id").alias("views")))
    ranked = _ranked(pairs, [F.desc("views"), F.asc("item_id"), F.asc("item_title")], n)
    return ranked.select("rank", "item_id", "item_title", "views")


def top_item_retention(logs: DataFrame, n: int = 5) -> DataFrame:
    """Per-episode continuation of the top items' rows, grouped by title text.

    The top item ids (at most ``n`` rows) are broadcast into a semi join.
    """
    ids = top_items(logs, n).select("item_id").distinct()
    kept = logs.join(F.broadcast(ids), "item_id", "left_semi")
    return (kept.where(F.col("item_title").isNotNull() & F.col("episode_number").isNotNull())
            .groupBy("item_title", "episode_number")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("label_next_episode").alias("continuation_rate")))


def retention_matrix(curves: DataFrame, titles: list[str]) -> DataFrame:
    """Curves in wide form: a row per episode, a continuation column per title.

    A column is named by the title's number and the title, because titles may
    differ in case only and column names may not.
    """
    names = [f"{i} {title}" for i, title in enumerate(titles, 1)]
    if not names:
        return curves.select("episode_number").distinct()
    named = F.create_map(*[F.lit(x) for pair in zip(titles, names) for x in pair])
    return (curves.withColumn("column", F.element_at(named, F.col("item_title")))
            .groupBy("episode_number").pivot("column", names)
            .agg(F.first("continuation_rate"))
            .orderBy("episode_number"))


def item_leaderboard(logs: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` items by views with reach, depth, continuation and completion.

    The ranking needs only the per-item view count; the remaining figures and
    the most frequent title are computed for the ``n`` chosen items alone.
    """
    views = logs.groupBy("item_id").agg(F.count("user_id").alias("views"))
    top = _ranked(views, [F.desc("views"), F.asc("item_id")], n)
    chosen = logs.join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
    figures = chosen.groupBy("item_id").agg(
        F.countDistinct("user_id").alias("viewers"),
        F.max("episode_number").alias("max_episode"),
        F.avg("label_next_episode").alias("continuation_rate"),
        F.avg("completed_fraction").alias("mean_completed_fraction"))
    titles = (chosen.where(F.col("item_title").isNotNull())
              .groupBy("item_id", "item_title").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("item_id")
              .agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("item_title").alias("t")))["t"]
                   .alias("item_title")))
    return (top.join(figures, "item_id", "left").join(titles, "item_id", "left")
            .select("rank", "item_id", "item_title", "views", "viewers", "max_episode",
                    "continuation_rate", "mean_completed_fraction"))


def item_directory(logs: DataFrame) -> DataFrame:
    """Distinct (item_id, item_title) pairs, sorted by title then id."""
    return (logs.select("item_id", "item_title").distinct()
            .orderBy(F.asc_nulls_first("item_title"), "item_id"))


def item_summary(logs: DataFrame, item_id: int) -> DataFrame:
    """Distinct viewers, events and deepest episode of one item (0, 0, NULL when absent)."""
    rows = logs.where(F.col("item_id") == F.lit(item_id))
    return rows.agg(
        F.countDistinct("user_id").alias("viewers"),
        F.count(F.lit(1)).alias("events"),
        F.max("episode_number").alias("max_episode"),
    ).select(F.lit(item_id).cast("bigint").alias("item_id"), "viewers", "events", "max_episode")


def item_deep_dive(logs: DataFrame, item_id: int) -> DataFrame:
    """One item, episode by episode: events, continuation, viewers reaching
    the episode and viewers whose deepest episode it is."""
    rows = logs.where(F.col("item_id") == F.lit(item_id))
    per_episode = (rows.where(F.col("episode_number").isNotNull())
                   .groupBy("episode_number")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.avg("label_next_episode").alias("continuation_rate"),
                        F.countDistinct("user_id").alias("viewers_reaching")))
    stopping = (binge_depth(rows).where(F.col("max_episode").isNotNull())
                .groupBy(F.col("max_episode").alias("episode_number"))
                .agg(F.count(F.lit(1)).alias("viewers_stopping")))
    return (per_episode.join(stopping, "episode_number", "left")
            .select("episode_number", "events", "continuation_rate", "viewers_reaching",
                    F.coalesce("viewers_stopping", F.lit(0)).cast("bigint").alias("viewers_stopping")))


def title_events(logs: DataFrame, title: str) -> DataFrame:
    """Every row of the smallest item id whose rows carry exactly ``title``.

    The id is resolved by a scalar subquery, so the row filter is an
    ordinary comparison against a constant.
    """
    chosen = (logs.where(F.col("item_title") == F.lit(title))
              .select(F.min("item_id")).scalar())
    return logs.where(F.col("item_id") == chosen)
