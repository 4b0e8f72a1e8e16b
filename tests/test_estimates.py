"""Estimates: interval coverage in simulated logs, summaries against exact counts, calibration."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayline.operators import estimates as N
from stayline.operators.models import fit_calibrator
from stayline.plans import models, viewing
from stayline.session import work_dir
from stayline.sources.tables import watch_events

SCHEMA = "e bigint, u bigint, g bigint, y bigint"


def test_intervals_cover_the_true_rate(spark):
    """In each of 300 groups, viewers differ in how often they go on; on average it is 0.6."""
    rng = random.Random(3)
    rows = []
    for group in range(300):
        for viewer in range(60):
            rate = rng.choice([0.3, 0.9])
            rows += [(len(rows) + k, group * 60 + viewer, group, int(rng.random() < rate)) for k in range(5)]
    found = N.rate_intervals(spark.createDataFrame(rows, SCHEMA), "g", "y", "u", "e").collect()
    covered = sum(r.lower <= 0.6 <= r.upper for r in found)
    assert len(found) == 300 and 0.90 * 300 <= covered <= 0.985 * 300


def test_intervals_follow_the_clustered_error(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(400) if i % 10 else None, i % 2, int(rng.random() < 0.7)) for i in range(6_000)]
    rows += [(7_000, None, 5, 1)] * 3
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.g: r for r in N.rate_intervals(table, "g", "y", "u", "e").collect()}
    assert tuple(found[5]) == (5, 3, 1, 1, 1)
    for group in (0, 1):
        own = [r for r in rows if r[2] == group]
        rate = sum(r[3] for r in own) / len(own)
        sums = {}
        for e, u, _, y in own:
            key = ("row", e) if u is None else u
            sums[key] = sums.get(key, 0) + y - rate
        error = math.sqrt(sum(s * s for s in sums.values())) / len(own)
        r = found[group]
        assert (r.events, r.rate) == (len(own), pytest.approx(rate))
        assert abs(r.lower - (rate - 1.96 * error)) < 0.5 * error and abs(r.upper - (rate + 1.96 * error)) < 0.5 * error
    again = {r.g: r for r in N.rate_intervals(table.repartition(7).orderBy(F.desc("e")), "g", "y", "u", "e").collect()}
    assert again == found


def test_draws_have_a_poisson_distribution():
    weights = N._weights(np.arange(20_000, dtype=np.int64), 101, 42)
    assert weights.shape == (20_000, 101) and abs(weights.mean() - 1) < 0.005 and abs(weights.var() - 1) < 0.01
    assert abs(np.corrcoef(weights[:, :8], rowvar=False) - np.eye(8)).max() < 0.04


def test_week_overlap_is_close_and_needs_only_summaries(spark, tables):
    found = viewing.approx_week_overlap(spark, tables).collect()
    weeks = {}
    for r in watch_events(spark, tables).where("user_id IS NOT NULL").select(
            F.trunc(F.to_date("watch_start_time"), "week").alias("week"), "user_id").distinct().collect():
        weeks.setdefault(r.week, set()).add(r.user_id)
    assert {(r.week_a, r.week_b) for r in found} == {(a, b) for a in weeks for b in weeks if a < b}
    for r in found:
        a, b = weeks[r.week_a], weeks[r.week_b]
        for estimate, exact in ((r.viewers_a, len(a)), (r.viewers_b, len(b)), (r.viewers_either, len(a | b))):
            assert abs(estimate - exact) <= 0.05 * exact
        assert 0 <= r.viewers_both and abs(r.viewers_both - len(a & b)) <= 0.05 * len(a | b)
    # a new date joins the others
    path = work_dir(spark, tables, "viewing", "daily_viewers")
    before = {r.watch_date: bytes(r.viewers) for r in spark.read.parquet(path).collect()}
    day = watch_events(spark, tables).limit(50).withColumn("watch_start_time", F.lit("2030-01-01").cast("timestamp_ntz"))
    N.write_daily_summaries(day, path, add=True)
    after = {str(r.watch_date): bytes(r.viewers) for r in spark.read.parquet(path).collect()}
    assert after.pop("2030-01-01") and after == {str(k): v for k, v in before.items()}


def test_calibrator_is_the_best_rising_function(spark):
    rows = [(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.6, 1), (0.7, 0), (0.9, 1)]
    model = fit_calibrator(spark.createDataFrame(rows, "y_proba double, y_true bigint"))
    found = {r.y_proba: r.calibrated for r in model.transform(spark.createDataFrame(rows, "y_proba double, y_true bigint")).collect()}
    assert found == pytest.approx({0.1: 0, 0.2: 1 / 3, 0.3: 1 / 3, 0.6: 0.5, 0.7: 0.5, 0.9: 1})


def test_calibrated_model(spark, small_tables):
    found = models.continuation_calibration(spark, small_tables).collect()
    valid = models.continuation_end_to_end(spark, small_tables, build_features=False).first().n_valid
    assert abs(sum(r.n_rows for r in found) - valid / 2) <= 1
    assert all(r.bin <= 10 * r.mean_calibrated <= r.bin + 1 and 0 <= r.observed_rate <= 1 for r in found)
