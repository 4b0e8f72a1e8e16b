"""Catalog operators: flatten raw entries, expand episodes, pick and weight
items for episodic viewing, and profile the catalog.

Raw entries have the ``show_entries`` shape: nested, lenient and dirty.
Titles, types and statuses are kept exactly as written; episode counts are
read leniently from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import truncated_count
from .stats import describe_numeric, exact_quantiles
from .viewing import _ranked

CATALOG_COLUMNS = ["item_id", "title", "type", "episodes", "status", "season", "year", "duration_sec",
                   "score_mean", "score_median", "num_tags", "num_synonyms", "num_sources"]


def _list_size(c: str):
    return F.coalesce(F.size(F.col(c)), F.lit(0)).cast("bigint")


def flatten_catalog(entries: DataFrame) -> DataFrame:
    """One flat row per entry; the entry id is the item id.

    A null struct gives null fields; a null list counts 0 elements.
    """
    return entries.select(
        F.col("entry_id").alias("item_id"),
        "title", "type",
        truncated_count("episodes").alias("episodes"),
        "status",
        F.col("item_season.season").alias("season"),
        F.col("item_season.year").alias("year"),
        F.col("duration.value").alias("duration_sec"),
        F.col("score.arithmetic_mean").alias("score_mean"),
        F.col("score.median").alias("score_median"),
        _list_size("tags").alias("num_tags"),
        _list_size("synonyms").alias("num_synonyms"),
        _list_size("sources").alias("num_sources"),
    )


def expand_episodes(catalog: DataFrame, piece: int = 10_000) -> DataFrame:
    """One row per episode 1..n of every item with a positive count n.

    Episodes are counted out in pieces, so no array grows with an item's count.
    """
    firsts = F.sequence(F.lit(1).cast("bigint"), F.col("episodes"), F.lit(piece).cast("bigint"))
    pieces = catalog.where(F.col("episodes") > 0).select(
        "item_id", "title", "type", "year", "episodes", F.explode(firsts).alias("_first"))
    return pieces.select("item_id", "title", "type", "year", F.explode(
        F.sequence("_first", F.least(F.col("_first") + (piece - 1), "episodes"))).alias("episode_number"))


def eligible_items(catalog: DataFrame, kind: str = "TV", min_episodes: int = 8) -> DataFrame:
    """Items of type ``kind`` (exact text) with a known year and at least
    ``min_episodes`` episodes, an unknown count counting as 0."""
    return (catalog.where((F.col("type") == F.lit(kind))
                          & F.col("year").isNotNull()
                          & (F.coalesce(F.col("episodes"), F.lit(0)) >= F.lit(min_episodes)))
            .select("item_id", "title", "episodes", "year", "score_mean"))


def score_weights(items: DataFrame) -> DataFrame:
    """Draw weights from scores, normalized to sum to one.

    A missing score takes the median score of the items; with m the lowest
    filled score, ``w = max(score - m + 0.1, 0.1)``. When no item has a
    score, every item gets the same weight.
    """
    median = exact_quantiles(items, "score_mean", [0.5]).select("value").scalar()
    filled = items.select("item_id", F.coalesce(F.col("score_mean"), median).alias("score_filled"))
    low = filled.select(F.min("score_filled")).scalar()
    w = F.greatest(F.col("score_filled") - low + F.lit(0.1), F.lit(0.1))
    raw = filled.select("item_id", "score_filled", F.coalesce(w, F.lit(1.0)).alias("_w"))
    total = raw.select(F.sum("_w")).scalar()
    return raw.select("item_id", "score_filled", (F.col("_w") / total).alias("weight"))


def catalog_value_counts(entries: DataFrame) -> DataFrame:
    """Frequencies of each exact ``type`` and ``status`` text, null included."""
    stacked = entries.select(F.explode(F.array(
        F.struct(F.lit("type").alias("field"), F.col("type").alias("value")),
        F.struct(F.lit("status").alias("field"), F.col("status").alias("value")))).alias("s"))
    return stacked.groupBy("s.field", "s.value").agg(F.count(F.lit(1)).alias("items"))


def items_by_decade(catalog: DataFrame) -> DataFrame:
    return (catalog.where(F.col("year").isNotNull())
            .groupBy((F.floor(F.col("year") / 10) * 10).cast("bigint").alias("decade"))
            .agg(F.count(F.lit(1)).alias("items")))


def top_tags(entries: DataFrame, n: int = 30) -> DataFrame:
    """Most frequent tags (repeats within an entry count); ties go to the tag
    seen first in catalog order (entry id, then list position)."""
    tags = (entries.select("entry_id", F.posexplode("tags").alias("pos", "tag"))
            .where(F.col("tag").isNotNull()))
    counts = tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct("entry_id", "pos")).alias("first_seen"))
    return _ranked(counts, [F.desc("occurrences"), F.asc("first_seen")], n).select("rank", "tag", "occurrences")


def episode_count_summary(catalog: DataFrame) -> DataFrame:
    """Descriptive statistics of known episode counts, with p90 and p99."""
    return describe_numeric(catalog.where(F.col("episodes").isNotNull()), ["episodes"],
                            [0.25, 0.5, 0.75, 0.9, 0.99], ["p25", "p50", "p75", "p90", "p99"]).drop("feature")


def catalog_envelope(releases: DataFrame) -> DataFrame:
    """Top-level keys (sorted by code point), last update and score range of
    each release's JSON envelope."""
    env = F.col("envelope")
    return releases.select(
        "release_id",
        F.array_sort(F.json_object_keys(env)).alias("root_keys"),
        F.get_json_object(env, "$.lastUpdate").alias("last_update"),
        F.get_json_object(env, "$.scoreRange.minInclusive").try_cast("double").alias("score_min"),
        F.get_json_object(env, "$.scoreRange.maxInclusive").try_cast("double").alias("score_max"))


def retention_by_tag(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Events, items, viewers and continuation rate of each tag; an event counts
    once for every distinct tag of its item.

    Events are combined per item and viewer before the tags multiply them.
    """
    tags = entries.select(F.col("entry_id").alias("item_id"), F.explode(F.array_distinct("tags")).alias("tag")) \
        .where(F.col("tag").isNotNull())
    pairs = logs.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label_next_episode").alias("_continued"))
    items = pairs.groupBy("item_id").agg(F.sum("_n").alias("_n"), F.sum("_continued").alias("_continued"))
    reach = items.join(tags, "item_id").groupBy("tag").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("items"),
        (F.sum("_continued") / F.sum("_n")).alias("continuation_rate"))
    viewers = (pairs.where(F.col("user_id").isNotNull()).join(tags, "item_id").select("tag", "user_id").distinct()
               .groupBy("tag").agg(F.count(F.lit(1)).alias("viewers")))
    return reach.join(viewers, "tag", "left").select(
        "tag", "events", "items", F.coalesce("viewers", F.lit(0)).alias("viewers"), "continuation_rate")


def title_consistency(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Each title written for an item, beside the catalog's title, the number of
    other entries that share it, and how the two compare."""
    written = logs.groupBy("item_id", "item_title").agg(F.count(F.lit(1)).alias("events"))
    shared = entries.groupBy("title").agg((F.count(F.lit(1)) - 1).alias("_others"))
    catalog = entries.join(shared, "title", "left").select(
        F.col("entry_id").alias("item_id"), F.col("title").alias("catalog_title"), "_others", F.lit(True).alias("_known"))
    ours, theirs = F.col("item_title"), F.col("catalog_title")
    status = (F.when(F.col("_known").isNull(), "unknown_item")
              .when(ours.isNull() | theirs.isNull(), "missing")
              .when(ours == theirs, "same")
              .when(F.trim(F.lower(ours)) == F.trim(F.lower(theirs)), "spelling").otherwise("different"))
    return written.join(catalog, "item_id", "left").select(
        "item_id", "item_title", "events", "catalog_title", F.coalesce("_others", F.lit(0)).alias("namesakes"),
        status.alias("status"))
