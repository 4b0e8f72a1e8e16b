"""Features kept current part by part, and features of the past, against full computations."""

import datetime as dt
import random

import pytest
from stayline.operators.features import continuation_dataset
from stayline.operators.past_only import past_only_dataset

SCHEMA = ("event_id bigint, user_id bigint, item_id bigint, item_title string, watch_start_time timestamp_ntz, "
          "label_next_episode bigint, episode_number bigint, watch_time_sec bigint, completed_fraction double, "
          "engagement_level double, p_continue double")
DAY = dt.date(2024, 1, 1)


def _events(count, seed):
    """Made-up events: one viewer has a third of them, many start together, some are copies or lack a value."""
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 1, 2, 3, 4, None]), rng.randrange(3), "t", dt.datetime(2024, 1, rng.randrange(1, 9)),
             rng.randrange(2), 1, 60, 0.5, 0.5, rng.choice([None, 0.25, 0.75])) for i in range(count)]
    return rows + rng.sample(rows, count // 5)


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_later_events_and_copies_change_no_past(spark):
    rows = _events(150, 3)
    split = dt.datetime(2024, 1, 5)
    whole = past_only_dataset(spark.createDataFrame(rows, SCHEMA), rows_per_range=20)
    first = past_only_dataset(spark.createDataFrame(sorted({r for r in rows if r[4] <= split}, key=str), SCHEMA))
    key = lambda row: row[0]
    assert sorted(map(tuple, whole.where(whole.watch_start_time <= split).collect()), key=key) == \
        sorted(map(tuple, first.collect()), key=key)
