"""Declared schemas of the raw tables and their readers.

Every reader passes an explicit schema, so no job infers types from data
and a missing or mistyped column fails at plan time, before any task runs.
Parquet readers select only the columns a job needs; Catalyst then prunes
the scan (``ReadSchema``) and pushes filters into it (``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WATCH_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("engagement_level", T.DoubleType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_title", T.StringType()),
    T.StructField("episode_number", T.LongType()),
    T.StructField("watch_start_time", T.TimestampNTZType()),
    T.StructField("watch_time_sec", T.LongType()),
    T.StructField("completed_fraction", T.DoubleType()),
    T.StructField("label_next_episode", T.LongType()),
    T.StructField("p_continue", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

VIEWERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("engagement_level", T.DoubleType()),
])

PLAY_RECORDS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("extra", T.StringType()),
])

SHOW_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("episodes", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("item_season", T.StructType([
        T.StructField("season", T.StringType()),
        T.StructField("year", T.LongType())])),
    T.StructField("duration", T.StructType([
        T.StructField("value", T.LongType()),
        T.StructField("unit", T.StringType())])),
    T.StructField("score", T.StructType([
        T.StructField("arithmetic_mean", T.DoubleType()),
        T.StructField("median", T.DoubleType())])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("synonyms", T.ArrayType(T.StringType())),
    T.StructField("sources", T.ArrayType(T.StringType())),
])

GAME_SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("hours_played", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

CATALOG_RELEASES_SCHEMA = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("envelope", T.StringType()),
])

SCHEMAS = {
    "watch_events": WATCH_EVENTS_SCHEMA,
    "viewers": VIEWERS_SCHEMA,
    "play_records": PLAY_RECORDS_SCHEMA,
    "game_sessions": GAME_SESSIONS_SCHEMA,
    "show_entries": SHOW_ENTRIES_SCHEMA,
    "catalog_releases": CATALOG_RELEASES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema.

    A declared schema alone would read a missing column as nulls, so the files'
    own schema is checked first.
    """
    path, schema = table_path(tables_dir, name), SCHEMAS[name]
    require_columns(spark.read.parquet(path), schema.fieldNames(), name)
    return spark.read.schema(schema).parquet(path)


def watch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_events")


def viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "viewers")


def play_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_records")


def game_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_sessions")


def show_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "show_entries")


def catalog_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_releases")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early, from the schema alone, when a needed column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")
