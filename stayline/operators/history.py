"""What was in force when an event happened, and in which order things were taken up."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_at_event(events: DataFrame, time: str, states: DataFrame, state_id: str, since: str) -> DataFrame:
    """Add the id and the start of the latest of ``states`` that began no later than the event.

    Of states that begin together the largest id counts, and one without a start never
    does. Events before the first state get nulls.

    There is no key to join on: all events look at the same few states. The calendar
    serves as one. Each state is listed under every date on which it was in
    force, so an event meets the states of its own date only. The list has a row per date
    and per state, however many events there are, and is sent to them.
    """
    begun = states.where(F.col(since).isNotNull()).groupBy(since).agg(F.max(state_id).alias(state_id))
    spans = begun.withColumn("_until", F.lead(since).over(Window.orderBy(since)))  # one row per state
    last_date = events.agg(F.max(F.to_date(time))).scalar()
    last = F.least(F.to_date("_until"), last_date)
    dates = spans.where(last >= F.to_date(since)).select(
        "*", F.explode(F.sequence(F.to_date(since), last)).alias("_date"))
    now = F.col(time)
    in_force = (F.to_date(time) == F.col("_date")) & (now >= F.col(since)) & (F.col("_until").isNull() | (now < F.col("_until")))
    return events.join(F.broadcast(dates), in_force, "left").drop("_until", "_date")


def release_dates(envelopes: DataFrame) -> DataFrame:
    """When each catalog release was last updated, as ``release_id, released_on``; null if it does not say."""
    text = F.get_json_object("envelope", "$.lastUpdate")
    day = F.when(text.rlike("^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$"), F.replace(text, F.lit("/"), F.lit("-")))
    return envelopes.select("release_id", day.try_cast("date").alias("released_on"))


def frequent_sequences(first_times: DataFrame, owner: str, item: str, time: str, min_share: float) -> DataFrame:
    """Orders in which many owners took up items: ``items, owners, share``.

    ``first_times`` holds one row per owner and item. A sequence of two or more items is
    supported by those who took up each one later than the one before, whatever lies
    between. It is returned when two owners and ``min_share`` of all support it.

    An owner's items form one row, which the number of items bounds. Items taken up
    at one moment stand together there, so none of them follows another.
    """
    spark = first_times.sparkSession
    moments = first_times.groupBy(owner, time).agg(F.collect_list(item).alias("_items"))
    histories = moments.groupBy(owner).agg(F.transform(
        F.array_sort(F.collect_list(F.struct(time, "_items"))), lambda m: m["_items"]).alias("sequence"))
    owners = histories.count()
    least = max(2, math.ceil(min_share * owners - 1e-9))
    if owners < least:
        return spark.createDataFrame([], "items array<string>, owners bigint, share double")
    miner = PrefixSpan(minSupport=(least - 0.5) / owners, maxPatternLength=2 ** 31 - 1, sequenceCol="sequence")
    single = F.forall("sequence", lambda together: F.size(together) == 1) & (F.size("sequence") > 1)
    return miner.findFrequentSequentialPatterns(histories).where(single).select(
        F.flatten("sequence").alias("items"), F.col("freq").alias("owners"), (F.col("freq") / owners).alias("share"))
