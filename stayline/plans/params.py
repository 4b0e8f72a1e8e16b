"""Defaults for jobs that take a chosen item, title or player.

When the caller gives no value, one is picked from the data with a small
aggregation whose single result row is all that reaches the driver; the
job then filters on a constant, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_item(logs: DataFrame) -> int | None:
    """The item with the most rows, ties to the smaller id."""
    row = (logs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("item_id")).select("item_id").first())
    return None if row is None else int(row[0])


def most_common_title(logs: DataFrame) -> str | None:
    """The most frequent non-null title text, ties to the smallest."""
    row = (logs.where(F.col("item_title").isNotNull())
           .groupBy("item_title").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("item_title")).select("item_title").first())
    return None if row is None else row[0]


def busiest_episode(logs: DataFrame, item_id: int) -> int | None:
    """The episode of ``item_id`` with the most rows, ties to the smaller number."""
    row = (logs.where((F.col("item_id") == F.lit(item_id)) & F.col("episode_number").isNotNull())
           .groupBy("episode_number").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("episode_number")).select("episode_number").first())
    return None if row is None else int(row[0])


def median_player(users: DataFrame) -> int | None:
    """A player with a typical total: the smallest id among players whose
    total is the lowest at or above the median total."""
    from ..operators.stats import exact_quantiles
    med = exact_quantiles(users, "total_playtime_value", [0.5]).select("value").scalar()
    row = (users.where(F.col("total_playtime_value") >= med)
           .orderBy("total_playtime_value", "user_id").select("user_id").first())
    return None if row is None else int(row[0])
