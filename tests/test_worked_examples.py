"""Small hand-built inputs whose answers are worked out by hand: ties on
time, midnight crossings, dirty numbers, sparse catalogs, quantile ties,
histogram edges and tied scores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stayline.operators import catalog as K
from stayline.operators import cohorts as C
from stayline.operators import evaluation as E
from stayline.operators import features as X
from stayline.operators import play as P
from stayline.operators import stats as S
from stayline.operators import viewing as V
from stayline.sources.tables import PLAY_RECORDS_SCHEMA, SHOW_ENTRIES_SCHEMA, WATCH_EVENTS_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


VIEWING = [
    # event, user, item, episode, time, label
    (1, 1, 10, 1, "2024-01-01 00:00", 1),
    (2, 1, 20, 1, "2024-01-01 00:00", 0),
    (3, 1, 10, 2, "2024-01-02 06:00", 1),
    (4, 1, 10, 3, "2024-01-04 01:00", 0),
    (5, 2, 10, 1, "2024-01-01 23:00", 1),
    (6, 2, 10, 2, "2024-01-02 01:00", 0),
    (7, 3, 30, 1, "2024-01-03 00:00", 1),
    (8, 3, 30, 2, "2024-01-03 12:00", 1),
]


@pytest.fixture()
def viewing_log(spark):
    rows = [(e, u, 0.5, i, f"item {i}", ep, ts(t), 600, 0.5, lab, 0.5, ts(t)) for e, u, i, ep, t, lab in VIEWING]
    return spark.createDataFrame(rows, WATCH_EVENTS_SCHEMA)


@pytest.mark.parametrize("rows_per_range", [100, 2])
def test_history_features_follow_time_then_event_id(viewing_log, rows_per_range):
    got = {r.event_id: r for r in X.continuation_dataset(viewing_log, rows_per_range).collect()}
    expect = {1: (0, 0, 0.625), 2: (1, 0, 1.0), 3: (2, 1, 0.5), 4: (3, 2, 2 / 3),
              5: (0, 0, 0.625), 6: (1, 1, 1.0), 7: (0, 0, 0.625), 8: (1, 1, 1.0)}
    for e, (w1, w2, w3) in expect.items():
        r = got[e]
        assert (r.user_prev_episodes, r.user_prev_episodes_this_item) == (w1, w2)
        assert r.user_prev_cont_rate == pytest.approx(w3)
    assert got[1].item_num_watch_events == 5 and got[1].item_num_users == 2


def test_days_since_first_counts_whole_days(viewing_log):
    days = {r.event_id: r.days_since_first for r in C.viewer_cohorts(viewing_log).collect()}
    assert days == {1: 0, 2: 0, 3: 1, 4: 3, 5: 0, 6: 0, 7: 0, 8: 0}


def test_retention_depth_and_survival(viewing_log):
    rates = {r.episode_number: r.continuation_rate for r in V.retention_by_episode(viewing_log).collect()}
    assert rates[1] == pytest.approx(0.75) and rates[2] == pytest.approx(2 / 3) and rates[3] == 0
    depth = {r.max_episode: r.pairs for r in V.binge_depth_distribution(V.binge_depth(viewing_log)).collect()}
    assert depth == {1: 1, 2: 2, 3: 1}
    surv = {(str(r.cohort_date), r.days_since_first): r.survival_rate
            for r in C.cohort_survival(viewing_log).collect()}
    assert surv == {("2024-01-01", 0): 1.0, ("2024-01-01", 1): 0.5, ("2024-01-01", 3): 0.5,
                    ("2024-01-03", 0): 1.0}


def test_dirty_play_log(spark):
    rows = [(1, "Alpha, Part 2", "purchase", "1", "0"), (1, "Alpha, Part 2", "play", "2.5", "0"),
            (1, "Alpha, Part 2", "play", "oops", "0"), (1, 'Say "Hi", Bob', "play", "3.5", "0"),
            (2, "Beta", "play", "NaN", "0"), (2, "", "play", "9", "0"), (3, "Beta", "Play", "4", "0"),
            (4, "Gamma", "play", " 1e3 ", "0"), (4, "Gamma", "play", "1,5", "0"), (None, "Gamma", "play", "2", "0")]
    records = spark.createDataFrame(rows, PLAY_RECORDS_SCHEMA)
    users = {r.user_id: r for r in P.user_totals(P.play_ingestion(records)).collect()}
    assert set(users) == {1, 2, 4}
    assert (users[1].total_playtime_value, users[1].sessions, users[1].unique_games) == (6.0, 3, 2)
    assert (users[1].avg_session_length, users[1].playtime_per_game) == (2.0, 3.0)
    assert (users[2].total_playtime_value, users[2].sessions, users[2].unique_games) == (0.0, 1, 1)
    assert users[4].total_playtime_value == 1000.0 and users[4].sessions == 2


def test_sparse_catalog(spark):
    def entry(i, title, kind, episodes, year=None, score=None, tags=None):
        return (i, title, kind, episodes, None, (None, year) if year else None, None,
                (score, None) if score is not None else None, tags, None, None)
    entries = spark.createDataFrame([
        entry(0, "A", "TV", "8", 1999, 6.0, ["y", "x"]),
        entry(1, "B", "TV", "12", 2001, 8.0, ["x", "y"]),
        entry(2, "B", "TV", " 10.5", 2009, None, None),
        entry(3, "C", "MOVIE", "0", None, None, ["z"]),
        entry(4, "D", "TV", None),
        entry(5, "E", "tv", "tbd", 2010, 5.0, [None, "z"]),
    ], SHOW_ENTRIES_SCHEMA)
    catalog = K.flatten_catalog(entries)
    got = {r.item_id: (r.episodes, r.num_tags) for r in catalog.collect()}
    assert got == {0: (8, 2), 1: (12, 2), 2: (10, 0), 3: (0, 1), 4: (None, 0), 5: (None, 2)}
    for piece in (1, 4, 10_000):
        episodes = sorted((r.item_id, r.episode_number) for r in K.expand_episodes(catalog, piece).collect())
        assert episodes == [(i, n) for i, count in enumerate([8, 12, 10]) for n in range(1, count + 1)]
    weights = {r.item_id: r.weight for r in K.score_weights(K.eligible_items(catalog)).collect()}
    assert weights == pytest.approx({0: 0.1 / 3.3, 1: 2.1 / 3.3, 2: 1.1 / 3.3})
    assert [r.tag for r in K.top_tags(entries, 10).orderBy("rank").collect()] == ["y", "x", "z"]


def test_all_missing_scores_give_equal_weights(spark):
    items = spark.createDataFrame([(1, None), (2, None)], "item_id bigint, score_mean double")
    assert {r.weight for r in K.score_weights(items).collect()} == {0.5}


@pytest.fixture()
def totals(spark):
    values = [1, 2, 2, 2, 5, 6, 7, 8, 9, 100]
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)],
                                 "user_id bigint, total_playtime_value double")


def test_quantile_ties_and_tiers(totals):
    churn = P.churn_label(totals)
    assert churn.where("churned = 1").count() == 4
    tiered = P.playtime_tiers(churn)
    assert [r.players for r in P.tier_counts(tiered).collect()] == [4, 0, 2, 2, 2]
    assert [r.churn_rate for r in P.churn_by_tier(tiered).collect()] == [1.0, None, 0.0, 0.0, 0.0]
    box = S.box_stats(totals, "total_playtime_value", []).first()
    assert (box.q1, box.median, box.q3) == (2.0, 5.5, 7.75)
    assert (box.whisker_low, box.whisker_high, box.outliers) == (1.0, 9.0, 1)


def test_equal_quantile_edges_fail(spark):
    flat = spark.createDataFrame([(i, 1.0 if i < 5 else float(i)) for i in range(10)],
                                 "user_id bigint, total_playtime_value double")
    with pytest.raises(Exception, match="not distinct"):
        P.playtime_tiers(flat.withColumn("churned", F.lit(0))).collect()


def test_histogram_edge_rules(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    left = [r.n for r in S.equal_width_histogram(df, "x", 2, "n", "left").collect()]
    right = [r.n for r in S.equal_width_histogram(df, "x", 2, "n", "right").collect()]
    assert left == [2, 3] and right == [3, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    bins = S.equal_width_histogram(const, "x", 4, "n", "left").collect()
    assert bins[0].lower == 2.5 and bins[-1].upper == 3.5 and sum(b.n for b in bins) == 2


def test_tied_scores(spark):
    pairs = [(1, .9), (1, .8), (0, .8), (1, .5), (0, .4), (1, .3), (0, .3), (0, .1)]
    pred = spark.createDataFrame([(t, s, int(s >= .5)) for t, s in pairs], "y_true bigint, y_proba double, y_pred bigint")
    m = E.binary_metrics(pred).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.75, 0.75, 0.75, 0.75))
    assert E.roc_auc(pred).first().roc_auc == pytest.approx(0.75)
    at_03 = pred.withColumn("y_pred", (F.col("y_proba") >= 0.3).cast("bigint"))
    m = E.binary_metrics(at_03).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.625, 4 / 7, 1.0, 0.727273), abs=1e-6)
    cells = {(r.y_true, r.y_pred): r.rows for r in E.confusion_matrix(pred).collect()}
    assert cells == {(1, 1): 3, (0, 1): 1, (1, 0): 1, (0, 0): 3}


def test_single_class_auc_is_null(spark):
    pred = spark.createDataFrame([(1, .4, 0), (1, .6, 1)], "y_true bigint, y_proba double, y_pred bigint")
    r = E.roc_auc(pred).first()
    assert (r.positives, r.negatives, r.roc_auc) == (2, 0, None)


def test_empty_scores_give_zero_metrics(spark):
    pred = spark.createDataFrame([], "y_true bigint, y_proba double, y_pred bigint")
    assert E.roc_auc(pred).first().roc_auc is None
    m = E.binary_metrics(pred).first()
    assert (m.n_rows, m.accuracy, m.precision) == (0, 0.0, 0.0)
