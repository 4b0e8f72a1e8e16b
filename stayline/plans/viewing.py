"""Viewing-log jobs. Each takes ``(spark, tables_dir)`` and optional
parameters, reads ``watch_events`` from ``tables_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts as C
from ..operators import estimates as N
from ..operators import stats as S
from ..operators import viewing as V
from ..functions.columns import QUARTILE_LABELS, label_of
from ..session import checkpointed, work_dir
from ..sources.tables import watch_events
from .catalog import catalog_table
from .params import busiest_item, most_common_title


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watch_events(spark, tables_dir)


def retention_by_episode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of continuing to the next episode at each episode number."""
    return V.retention_by_episode(_logs(spark, tables_dir))


def baseline_vs_observed_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed continuation per episode against the base-curve expectation."""
    return V.baseline_vs_observed(_logs(spark, tables_dir))


def item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: events, distinct viewers, mean continuation propensity."""
    return V.item_stats(_logs(spark, tables_dir))


def viewing_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, viewers, items, episode range and time range of the log."""
    return V.viewing_overview(_logs(spark, tables_dir))


def binge_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest episode per (viewer, item)."""
    return V.binge_depth(_logs(spark, tables_dir))


def binge_depth_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of (viewer, item) pairs stopping at each depth."""
    return V.binge_depth_distribution(V.binge_depth(_logs(spark, tables_dir)))


def item_depth_distribution(spark: SparkSession, tables_dir: str, item_id: int | None = None) -> DataFrame:
    """Depth distribution of one item's viewers (default: the busiest item)."""
    logs = _logs(spark, tables_dir)
    item_id = busiest_item(logs) if item_id is None else item_id
    return V.binge_depth_distribution(V.binge_depth(logs.where(F.col("item_id") == F.lit(item_id))))


def episodes_per_viewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes watched by each viewer over all items."""
    return V.episodes_per_viewer(_logs(spark, tables_dir))


def episodes_watched_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of episodes watched per viewer."""
    per_viewer = V.episodes_per_viewer(_logs(spark, tables_dir))
    return S.equal_width_histogram(per_viewer, "episodes_watched", bins, "viewers", closed="left")


def engagement_vs_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's engagement level beside the episodes they watched."""
    return V.engagement_vs_volume(_logs(spark, tables_dir))


def _engagement_quartiles(logs: DataFrame) -> DataFrame:
    """Viewers with a known engagement level, their episodes watched and quartile ``q``, 0 to 3."""
    evv = checkpointed(V.engagement_vs_volume(logs).where(F.col("engagement_level").isNotNull()))
    edges = S.quantile_edges(evv, "engagement_level", [0.0, 0.25, 0.5, 0.75, 1.0]).select("edges").scalar()
    return evv.withColumn("q", S.rank_by_edges(F.col("engagement_level"), edges, 2, 3))


def cohort_survival_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival curves of each cohort, split by the viewer's engagement quartile."""
    logs = _logs(spark, tables_dir)
    quartiles = _engagement_quartiles(logs).select("user_id", label_of(F.col("q"), QUARTILE_LABELS).alias("quartile"))
    return C.survival_by_group(logs, quartiles, "quartile")


def engagement_quartile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers cut into engagement quartiles, with episodes watched per quartile."""
    ranked = _engagement_quartiles(_logs(spark, tables_dir))
    basic = ranked.groupBy("q").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.avg("episodes_watched").alias("mean_episodes"),
        F.max("episodes_watched").alias("max_episodes"))
    medians = S.exact_quantiles(ranked, "episodes_watched", [0.5], ["q"]).select(
        "q", F.col("value").alias("median_episodes"))
    grid = spark.range(4).select(F.col("id").cast("int").alias("q"))
    return (grid.join(basic, "q", "left").join(medians, "q", "left")
            .select(label_of(F.col("q"), QUARTILE_LABELS).alias("quartile"),
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                    "mean_episodes", "median_episodes", "max_episodes", "q")
            .orderBy("q").drop("q"))


def top_items(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The most-viewed (item, title) pairs."""
    return V.top_items(_logs(spark, tables_dir), n)


def top_item_retention(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Continuation curves of the most-viewed items, by title."""
    return V.top_item_retention(_logs(spark, tables_dir), n)


def retention_matrix(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top-item curves in wide form: a row per episode, a column per title."""
    curves = V.top_item_retention(_logs(spark, tables_dir), n)
    titles = sorted(r[0] for r in curves.select("item_title").distinct().collect())
    return V.retention_matrix(curves, titles)


def item_leaderboard(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top items by views with reach, depth, continuation and completion."""
    return V.item_leaderboard(_logs(spark, tables_dir), n)


def item_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (item_id, item_title) pairs sorted by title."""
    return V.item_directory(_logs(spark, tables_dir))


def item_retention(spark: SparkSession, tables_dir: str, item_id: int | None = None) -> DataFrame:
    """Per-episode continuation of one item (default: the busiest item)."""
    logs = _logs(spark, tables_dir)
    item_id = busiest_item(logs) if item_id is None else item_id
    return V.retention_by_episode(logs.where(F.col("item_id") == F.lit(item_id)))


def item_summary(spark: SparkSession, tables_dir: str, item_id: int | None = None) -> DataFrame:
    """Viewers, events and deepest episode of one item (default: the busiest)."""
    logs = _logs(spark, tables_dir)
    item_id = busiest_item(logs) if item_id is None else item_id
    return V.item_summary(logs, item_id)


def item_deep_dive(spark: SparkSession, tables_dir: str, item_id: int | None = None) -> DataFrame:
    """One item episode by episode (default: the busiest item)."""
    logs = _logs(spark, tables_dir)
    item_id = busiest_item(logs) if item_id is None else item_id
    return V.item_deep_dive(logs, item_id)


def title_events(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """All rows of the item a title resolves to (default: the most common title)."""
    logs = _logs(spark, tables_dir)
    title = most_common_title(logs) if title is None else title
    return V.title_events(logs, title)


def viewer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows tagged with the viewer's cohort date and days since first event."""
    return C.viewer_cohorts(_logs(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers per cohort date."""
    return C.cohort_sizes(_logs(spark, tables_dir))


def cohort_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active viewers per cohort and day number."""
    return C.cohort_active_users(C.viewer_cohorts(_logs(spark, tables_dir)))


def cohort_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort active exactly n days after first viewing."""
    return C.cohort_survival(_logs(spark, tables_dir))


def early_cohort_survival(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """Survival rows of chosen cohorts (default: the three earliest)."""
    return C.select_cohorts(C.cohort_survival(_logs(spark, tables_dir)), dates)


def cohort_date_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohort dates, ascending."""
    return C.cohort_date_list(_logs(spark, tables_dir))


def viewing_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column type and non-null count of the log."""
    return S.table_profile(_logs(spark, tables_dir))


def item_completion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each item's viewers who reach each quarter of its episodes."""
    return V.completion_funnel(V.binge_depth(_logs(spark, tables_dir)), catalog_table(spark, tables_dir))


def retention_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuation rate of each episode with a 95% interval over viewers."""
    logs = watch_events(spark, tables_dir).where(F.col("episode_number").isNotNull())
    return N.rate_intervals(logs, "episode_number", "label_next_episode", "user_id", "event_id").withColumnRenamed(
        "rate", "continuation_rate")


def approx_week_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers two weeks share, for every pair of weeks, from daily summaries.

    The log is read once, to write the summaries; weeks are then merged from them.
    """
    path = N.write_daily_summaries(watch_events(spark, tables_dir), work_dir(spark, tables_dir, "viewing", "daily_viewers"))
    daily = spark.read.parquet(path)
    sets = daily.select("watch_date", F.trunc("watch_date", "week").alias("week"))
    weeks = checkpointed(N.summaries_of(daily, sets, "week"))
    first = weeks.select(F.col("week").alias("week_a"), F.col("viewers").alias("_a"))
    second = weeks.select(F.col("week").alias("week_b"), F.col("viewers").alias("_b"))
    last = weeks.agg(F.max("week")).scalar()
    later = first.where(F.col("week_a") < last).withColumn(
        "week_b", F.explode(F.sequence(F.date_add("week_a", 7), last, F.expr("INTERVAL 7 DAYS"))))
    return later.join(second, "week_b").select("week_a", "week_b", *N.overlap(F.col("_a"), F.col("_b")))
