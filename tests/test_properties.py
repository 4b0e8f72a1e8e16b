"""Differential and property tests of the shared building blocks against
NumPy and pandas on generated inputs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayline.operators import ordering as O
from stayline.operators import sampling as R
from stayline.operators import stats as S

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.integers(min_value=-5, max_value=40).map(float), min_size=1, max_size=60)


@SETTINGS
@given(values)
def test_exact_quantiles_match_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {r.probability: r.value for r in S.exact_quantiles(df, "x", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(np.array(xs), p)), rel=1e-12, abs=1e-12)


@SETTINGS
@given(values)
def test_left_closed_histogram_matches_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.n for r in S.equal_width_histogram(df, "x", 7, "n", "left").collect()]
    lo, hi = min(xs), max(xs)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    expect, _ = np.histogram(xs, bins=7, range=(lo, hi))
    assert got == expect.tolist()


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 1000), st.integers(-3, 9)), min_size=1, max_size=80,
                unique_by=lambda t: (t[0], t[1])),
       st.booleans())
def test_running_totals_match_pandas_cumsum(spark, rows, descending):
    df = spark.createDataFrame(rows, "g bigint, k bigint, v bigint")
    got = O.running_totals(df, ["k"], ["v"], ["g"], descending=descending, rows_per_range=20).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).sort_values(["g", "k"], ascending=[True, not descending])
    pdf["cum_v"] = pdf.groupby("g")["v"].cumsum()
    merged = got.merge(pdf, on=["g", "k", "v"], suffixes=("", "_expected"))
    assert len(merged) == len(rows)
    assert (merged["cum_v"] == merged["cum_v_expected"]).all()


def test_small_groups_are_totalled_without_writing_the_rows(spark):
    df = spark.range(60).select((F.col("id") % 12).alias("g"), "id")
    got = O.running_totals(df, ["id"], ["id"], ["g"], rows_per_range=20)
    assert "ExistingRDD" not in got._jdf.queryExecution().toString()  # what a written table is read as
    assert {(r.id, r.cum_id) for r in got.collect()} == {(i, sum(range(i % 12, i + 1, 12))) for i in range(60)}


def test_copies_are_numbered_from_zero(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(2, "b")] + [(3, None)] * 2, "k bigint, s string")
    got = sorted((r.k, r.copy_index) for r in R.number_copies(df, "k").collect())
    assert got == [(1, 0), (1, 1), (1, 2), (2, 0), (3, 0), (3, 1)]


def test_sample_is_exact_and_ignores_partitioning(spark):
    # made-up rows with repeats: 300 distinct keys, every tenth repeated twice
    rows = [(i, i % 7) for i in range(300)] + [(i, i % 7) for i in range(0, 300, 10)]
    df = spark.createDataFrame(rows, "event_id bigint, v bigint")
    a = sorted(tuple(r) for r in R.sample_rows(df, 50, "event_id").collect())
    b = sorted(tuple(r) for r in R.sample_rows(df.repartition(5).orderBy(F.rand(3)), 50, "event_id").collect())
    assert len(a) == 50 and a == b
    assert R.sample_rows(df, 10_000, "event_id").count() == len(rows)


def test_split_sizes_and_invariance(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "user_id bigint, churned bigint")
    a = R.stratified_split(df, "churned", ["user_id"])
    counts = {(r.churned, r.split): r["count"] for r in a.groupBy("churned", "split").count().collect()}
    assert counts[(1, "valid")] == round(0.2 * 333) and counts[(0, "valid")] == round(0.2 * 667)
    b = R.stratified_split(df.repartition(7), "churned", ["user_id"], rows_per_bucket=30)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def first_is(drawn, item):
    return drawn[(drawn.draw_order == 1) & (drawn.item_id == item)][["user_id"]]


def test_weighted_draw_with_one_overwhelming_item(spark):
    items = spark.createDataFrame([(1, 1.0), (2, 1e-20), (3, 1e-20)], "item_id bigint, weight double")
    drawn = R.weighted_draw(spark.range(20).withColumnRenamed("id", "user_id"), items, 3).toPandas()
    assert drawn.groupby("user_id")["item_id"].agg(set).eq({1, 2, 3}).all()
    none = R.weighted_draw(spark.range(20).withColumnRenamed("id", "user_id"), items.limit(0), 3)
    assert none.count() == 0


def test_weighted_draw_laws(spark):
    users = spark.range(4000).select(F.col("id").alias("user_id"))
    weights = {1: 0.5, 2: 0.3, 3: 0.15, 4: 0.05}
    items = spark.createDataFrame(list(weights.items()), "item_id bigint, weight double")
    drawn = R.weighted_draw(users, items, 3).toPandas()
    per_user = drawn.groupby("user_id")
    assert per_user.size().eq(3).all() and len(per_user) == 4000
    assert per_user["item_id"].nunique().eq(3).all()
    assert sorted(drawn["draw_order"].unique().tolist()) == [1, 2, 3]
    first = drawn[drawn.draw_order == 1]["item_id"].value_counts(normalize=True)
    for item, w in weights.items():
        se = (w * (1 - w) / 4000) ** 0.5
        assert abs(first.get(item, 0.0) - w) <= 4 * se
    second = drawn.merge(first_is(drawn, 1), on="user_id").query("draw_order == 2")["item_id"].value_counts(normalize=True)
    for item, w in {2: 0.6, 3: 0.3, 4: 0.1}.items():  # what is left once item 1, half the weight, is gone
        assert abs(second.get(item, 0.0) - w) <= 4 * (w * (1 - w) / 1900) ** 0.5
    # fewer items than k: every user gets all of them
    two = spark.createDataFrame([(1, 0.9), (2, 0.1)], "item_id bigint, weight double")
    assert R.weighted_draw(users.limit(50), two, 3).count() == 100


def test_history_of_a_hot_viewer_over_many_ranges(spark):
    """One viewer holds most rows, with missing and tied times and a repeated event
    (made up for the test); the features equal those of plain pandas."""
    import datetime as dt

    from stayline.operators import features as X
    from stayline.sources.tables import WATCH_EVENTS_SCHEMA

    start = dt.datetime(2024, 1, 1)
    rows = []
    for e in range(400):
        t = None if e % 97 == 0 else start + dt.timedelta(minutes=(e * 37) % 50)
        rows.append((e, 1 if e % 5 else 2 + e % 3, 0.5, e % 4, f"item {e % 4}", 1 + e % 7,
                     t, 600, 0.5, (e * 7) % 3 % 2, 0.5, t))
    rows.append(rows[7])
    got = X.continuation_dataset(spark.createDataFrame(rows, WATCH_EVENTS_SCHEMA), rows_per_range=30).select(
        "event_id", "user_prev_episodes", "user_prev_episodes_this_item", "user_prev_cont_rate").toPandas()
    pdf = pd.DataFrame([(r[0], r[1], r[3], r[6] or dt.datetime(1900, 1, 1), r[9]) for r in rows],
                       columns=["event_id", "user", "item", "t", "label"]).sort_values(["t", "event_id"])
    pdf["n"] = pdf.groupby("user").cumcount()
    pdf["n_item"] = pdf.groupby(["user", "item"]).cumcount()
    before = pdf.groupby("user")["label"].cumsum() - pdf["label"]
    pdf["rate"] = (before / pdf["n"]).where(pdf["n"] > 0, pdf["label"].mean())
    expected = pdf[["event_id", "n", "n_item", "rate"]].sort_values(["event_id", "n"]).to_numpy()
    found = got.sort_values(["event_id", "user_prev_episodes"]).to_numpy()
    assert found == pytest.approx(expected)
