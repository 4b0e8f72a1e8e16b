"""Streaming jobs resume from their checkpoint and end with the batch result,
including a late event that moves a viewer to an earlier cohort."""

import datetime as dt
import os
import random
import shutil

import pytest

from stayline.operators import cohorts as C
from stayline.operators import play as P
from stayline.operators import viewing as V
from stayline.plans.sql import reference_sql
from stayline.sources.tables import GAME_SESSIONS_SCHEMA, PLAY_RECORDS_SCHEMA, WATCH_EVENTS_SCHEMA
from stayline.streaming import jobs as J
from tests.compare import assert_same_rows


def event(e, u, item, ep, day, hour, label, late_days=0):
    start = dt.datetime(2024, 1, day, hour)
    return (e, u, 0.5, item, f"item {item}", ep, start, 600, 0.8, label, 0.4 + 0.1 * (e % 5),
            start + dt.timedelta(days=late_days, minutes=5))


FIRST = [event(1, 1, 10, 1, 3, 0, 1), event(2, 1, 10, 2, 4, 6, 0), event(3, 2, 11, 1, 3, 23, 1),
         event(3, 2, 11, 1, 3, 23, 1), event(4, None, 11, 2, 4, 1, 0)]
SECOND = [event(5, 2, 11, 2, 4, 1, 1), event(6, 1, 12, 1, 1, 0, 1, late_days=5),
          event(7, 3, 10, 1, 5, 0, 0)]


def as_set(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


@pytest.mark.parametrize("job, batch", [
    (J.streaming_retention_by_episode, V.retention_by_episode),
    (J.streaming_item_stats, V.item_stats),
    (J.streaming_cohort_activity, C.cohort_survival),
])
def test_viewing_streams_resume_and_match_batch(spark, scratch_dir, job, batch):
    source = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(FIRST, WATCH_EVENTS_SCHEMA).coalesce(1).write.parquet(source + "/part=1")
    kwargs = dict(source=source + "/*", checkpoint=os.path.join(scratch_dir, "ck"),
                  output=os.path.join(scratch_dir, "out"), max_files=1)
    first = job(spark, scratch_dir, **kwargs)
    assert as_set(first) == as_set(batch(spark.createDataFrame(FIRST, WATCH_EVENTS_SCHEMA)))
    spark.createDataFrame(SECOND, WATCH_EVENTS_SCHEMA).coalesce(1).write.parquet(source + "/part=2")
    final = job(spark, scratch_dir, **kwargs)
    everything = spark.createDataFrame(FIRST + SECOND, WATCH_EVENTS_SCHEMA)
    assert as_set(final) == as_set(batch(everything))
    # a batch that failed before its commit: part of its output exists and is written again
    for query in os.listdir(kwargs["checkpoint"]):
        for name in ("1", ".1.crc"):
            os.remove(os.path.join(kwargs["checkpoint"], query, "commits", name))
    again = job(spark, scratch_dir, **kwargs)
    assert as_set(again) == as_set(final) == as_set(job(spark, scratch_dir, **kwargs))


def test_default_folders_go_on_with_new_files_and_notice_replaced_ones(spark, scratch_dir):
    def deliver(name, rows):
        folder = f"{scratch_dir}/watch_events.parquet/{name}"
        spark.createDataFrame(rows, WATCH_EVENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)

    def batches(frame):
        return {int(p.split("_batch=")[1].split("/")[0]) for p in frame.inputFiles() if "_batch=" in p}
    deliver("part=1", FIRST)
    J.streaming_retention_by_episode(spark, scratch_dir)
    deliver("part=2", SECOND)
    final = J.streaming_retention_by_episode(spark, scratch_dir)
    assert as_set(final) == as_set(V.retention_by_episode(spark.createDataFrame(FIRST + SECOND, WATCH_EVENTS_SCHEMA)))
    assert batches(final) == {0, 1}  # the second run added a batch to the first one's
    os.remove(next(e.path for e in os.scandir(f"{scratch_dir}/watch_events.parquet/part=1") if e.name.startswith("part-")))
    file, = [e.path for e in os.scandir(f"{scratch_dir}/watch_events.parquet/part=2") if e.name.startswith("part-")]
    spark.createDataFrame(FIRST[:1], WATCH_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/other")
    shutil.copyfile(next(e.path for e in os.scandir(f"{scratch_dir}/other") if e.name.startswith("part-")), file)
    os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))  # of the file before
    again = J.streaming_retention_by_episode(spark, scratch_dir)
    assert as_set(again) == as_set(V.retention_by_episode(spark.createDataFrame(FIRST[:1], WATCH_EVENTS_SCHEMA)))


def test_late_event_moves_viewer_to_earlier_cohort(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(FIRST, WATCH_EVENTS_SCHEMA).coalesce(1).write.parquet(source + "/part=1")
    spark.createDataFrame(SECOND, WATCH_EVENTS_SCHEMA).coalesce(1).write.parquet(source + "/part=2")
    out = J.streaming_cohort_activity(spark, scratch_dir, source=source + "/*", max_files=1,
                                      checkpoint=os.path.join(scratch_dir, "ck"),
                                      output=os.path.join(scratch_dir, "out"))
    cohorts = {str(r.cohort_date) for r in out.collect()}
    assert "2024-01-01" in cohorts


def test_play_sessions_stream_adds_up(spark, scratch_dir):
    rows1 = [(1, "Alpha", "play", "2.5", "0"), (1, "Alpha", "play", "1", "0"), (2, "Beta", "purchase", "1", "0")]
    rows2 = [(1, "Alpha", "play", "oops", "0"), (2, "Beta", "play", "4", "0"), (1, "Alpha", "play", "2.5", "0")]
    source = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(rows1, PLAY_RECORDS_SCHEMA).coalesce(1).write.parquet(source + "/part=1")
    kwargs = dict(source=source + "/*", checkpoint=os.path.join(scratch_dir, "ck"),
                  output=os.path.join(scratch_dir, "out"), max_files=1)
    J.streaming_play_sessions(spark, scratch_dir, **kwargs)
    spark.createDataFrame(rows2, PLAY_RECORDS_SCHEMA).coalesce(1).write.parquet(source + "/part=2")
    final = J.streaming_play_sessions(spark, scratch_dir, **kwargs)
    batch = P.play_ingestion(spark.createDataFrame(rows1 + rows2, PLAY_RECORDS_SCHEMA))
    assert as_set(final) == as_set(batch)
    # the second batch wrote only the keys it touched
    written = spark.read.parquet(os.path.join(scratch_dir, "out", "sessions", "_batch=1"))
    assert {(r.user_id, r.game_name) for r in written.collect()} == {(1, "Alpha"), (2, "Beta")}


def test_player_status_ignores_order_and_repeats(spark, scratch_dir):
    def session(s, user, game, day, hours):
        start = dt.datetime(2024, 1, day)
        return (s, user, game, start, hours, start)
    batches = [[session(1, 1, "Alpha", 5, 2.0), session(2, 1, None, 9, None), session(3, None, "Beta", 1, 1.0)],
               [session(1, 1, "Alpha", 5, 2.0), session(4, 1, "Beta", 9, 0.5), session(5, 2, "Beta", 3, float("nan"))],
               [session(6, 1, "Gamma", 1, 1.0), session(4, 1, "Beta", 9, 0.5)]]
    expected = [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9), 4, 3.5, "Beta"),
                (2, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3), 1, 0.0, "Beta")]
    for name, order in [("forth", batches), ("back", batches[::-1])]:
        source = os.path.join(scratch_dir, name, "landing")
        for i, rows in enumerate(order):
            spark.createDataFrame(rows, GAME_SESSIONS_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
            result = J.streaming_player_status(spark, scratch_dir, source=source + "/*",
                                               checkpoint=os.path.join(scratch_dir, name, "ck"),
                                               output=os.path.join(scratch_dir, name, "out"))
        assert as_set(result) == expected


def test_play_spells_do_not_depend_on_batches_or_restarts(spark, scratch_dir):
    rng = random.Random(6)
    begin, hour = dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
    rows, at = [], {user: 0 for user in range(12)}
    for i in range(400):
        user = rng.randrange(12)
        at[user] += rng.choice([0, 1, 30, 719, 720, 721])  # gaps on both sides of the limit
        start = begin + at[user] * hour
        rows.append((i, user or None, "made-up game", start, rng.choice([0.5, None, float("nan")]),
                     start + rng.choice([0, 5, 167, 168, 169, 400]) * hour))
    rows += rng.sample(rows, 40)
    rows.sort(key=lambda r: r[5])
    table = spark.createDataFrame(rows, GAME_SESSIONS_SCHEMA)
    table.coalesce(1).write.parquet(f"{scratch_dir}/game_sessions.parquet")
    wanted = J.streaming_play_spells(spark, scratch_dir)
    assert_same_rows(wanted, reference_sql("streaming_play_spells"), scratch_dir)

    paths = dict(source=f"{scratch_dir}/landing/*", checkpoint=f"{scratch_dir}/ck", output=f"{scratch_dir}/out", max_files=1)
    before = set()
    for part, cuts in enumerate([(0, 90), (90, 91), (91, 300), (300, 440)]):
        spark.createDataFrame(rows[slice(*cuts)], GAME_SESSIONS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing/part={part}")
        found = set(map(tuple, J.streaming_play_spells(spark, scratch_dir, **paths).collect()))
        assert found >= before  # what was put out stays
        before = found
    assert before == set(map(tuple, wanted.collect())) and len(before) > 20
    late = [r.session_id for r in spark.read.parquet(f"{scratch_dir}/out/late").collect()]
    assert sorted(late) == sorted({r[0] for r in rows if r[1] and r[5] - r[3] > 168 * hour})
