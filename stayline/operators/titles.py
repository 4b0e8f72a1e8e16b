"""Find the catalog title that a misspelt one most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def plain_title(column: str) -> Column:
    """A title in lower case without outer spaces; null if nothing is left."""
    return F.nullif(F.trim(F.lower(column)), F.lit(""))


def closest_titles(typed: DataFrame, entries: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each ``typed_title``, the nearest title of ``entries(entry_id, title)``.

    Distance counts the characters to insert, delete or replace; the typed titles are taken as
    they are, those of the catalog by :func:`plain_title`. Ties go to the smallest id. If no title is
    within ``max_distance``, the result is null.

    Not every pair is compared. A catalog title is cut into one piece more than there may
    be edits, so one piece survives them all, at most ``max_distance`` characters from its
    place. Titles are joined on such a piece, its number and the catalog title's length.
    """
    pieces = max_distance + 1
    start = F.floor(F.col("_piece") * F.col("_length") / pieces).cast("int")
    size = (F.floor((F.col("_piece") + 1) * F.col("_length") / pieces) - start).cast("int")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    known = (entries.select("entry_id", "title", plain_title("title").alias("_plain")).where(F.col("_plain").isNotNull())
             .groupBy("_plain").agg(F.min(F.struct("entry_id", "title")).alias("_entry"))
             .withColumn("_length", F.length("_plain")).withColumn("_piece", numbers)
             .select("_plain", "_entry", "_length", "_piece", F.substring("_plain", start + 1, size).alias("_text")))
    every = typed.select("typed_title").where(F.col("typed_title").isNotNull()).distinct()
    own = F.length("typed_title")
    sought = (every.withColumn("_length", F.explode(F.sequence(F.greatest(own - max_distance, F.lit(0)), own + max_distance)))
              .withColumn("_piece", numbers)
              .withColumn("_at", F.explode(F.sequence(start - max_distance, start + max_distance)))
              .where((F.col("_at") >= 0) & (F.col("_at") + size <= own))
              .select("typed_title", "_length", "_piece", F.substring("typed_title", F.col("_at") + 1, size).alias("_text")).distinct())
    near = (sought.join(known, ["_length", "_piece", "_text"])
            .withColumn("_distance", F.levenshtein("typed_title", "_plain", max_distance)).where("_distance >= 0")
            .groupBy("typed_title").agg(F.min(F.struct("_distance", "_entry")).alias("_best")))
    return every.join(near, "typed_title", "left").select(
        "typed_title", F.col("_best._entry.entry_id").alias("item_id"), F.col("_best._entry.title").alias("title"),
        F.col("_best._distance").alias("distance"))
