"""Catalog jobs. Each takes ``(spark, tables_dir)``, reads ``show_entries``
(or ``catalog_releases``) from ``tables_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as K
from ..operators import history as H
from ..session import work_dir
from ..sources.files import read_catalog_documents
from ..sources.sinks import write_table
from ..sources.tables import catalog_releases, show_entries, watch_events


def catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.flatten_catalog(show_entries(spark, tables_dir))


def write_catalog(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Write the flat catalog and the per-episode table, replacing earlier ones."""
    catalog_path = work_dir(spark, tables_dir, "catalog", "catalog")
    episodes_path = work_dir(spark, tables_dir, "catalog", "episodes")
    write_table(catalog_table(spark, tables_dir), catalog_path)
    catalog = spark.read.parquet(catalog_path)
    write_table(K.expand_episodes(catalog), episodes_path)
    return catalog_path, episodes_path


def catalog_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten raw entries into the item catalog and write it with the episodes table."""
    catalog_path, _ = write_catalog(spark, tables_dir)
    return spark.read.parquet(catalog_path)


def import_catalog(spark: SparkSession, json_path: str) -> DataFrame:
    """Write the item catalog of raw JSON documents, replacing any earlier one."""
    path = work_dir(spark, json_path, "catalog", "catalog")
    write_table(K.flatten_catalog(read_catalog_documents(spark, json_path)), path)
    return spark.read.parquet(path)


def title_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of the viewing log against those of the catalog."""
    return K.title_consistency(watch_events(spark, tables_dir), show_entries(spark, tables_dir))


def release_at_event(spark: SparkSession, tables_dir: str, days_to_force: int = 0) -> DataFrame:
    """The catalog release in force at each viewing event. A release comes into
    force at midnight, ``days_to_force`` days after its last update."""
    released = H.release_dates(catalog_releases(spark, tables_dir)).select(
        "release_id", F.date_add("released_on", days_to_force).cast("timestamp_ntz").alias("in_force_since"))
    events = watch_events(spark, tables_dir).select("event_id", "watch_start_time").dropDuplicates(["event_id"])
    return H.state_at_event(events, "watch_start_time", released, "release_id", "in_force_since").select(
        "event_id", "watch_start_time", "release_id", "in_force_since")


def retention_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach and continuation rate of each catalog tag."""
    return K.retention_by_tag(watch_events(spark, tables_dir), show_entries(spark, tables_dir))


def episode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per episode of every item; written as the episodes table."""
    path = work_dir(spark, tables_dir, "catalog", "episodes")
    write_table(K.expand_episodes(catalog_table(spark, tables_dir)), path)
    return spark.read.parquet(path)


def eligible_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TV series with a known year and at least eight episodes."""
    return K.eligible_items(catalog_table(spark, tables_dir))


def item_score_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized draw weights of the eligible items."""
    return K.score_weights(K.eligible_items(catalog_table(spark, tables_dir)))


def catalog_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of item types and statuses, null counted."""
    return K.catalog_value_counts(show_entries(spark, tables_dir))


def items_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per release decade."""
    return K.items_by_decade(catalog_table(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Most frequent catalog tags."""
    return K.top_tags(show_entries(spark, tables_dir), n)


def episode_count_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of catalog episode counts."""
    return K.episode_count_summary(catalog_table(spark, tables_dir))


def catalog_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, last update and score range of each catalog release."""
    return K.catalog_envelope(catalog_releases(spark, tables_dir))
