"""Model invariants: probabilities in 0..1, importances summing to 1, an
AUC floor, scores unchanged by a save and load, and the split reproduced."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayline.operators import evaluation as E
from stayline.operators import features as X
from stayline.operators import models as M
from stayline.operators import sessions as D
from stayline.plans import models as PM
from stayline.plans import sessions
from stayline.sources.sinks import load_model, model_features, save_model
from stayline.sources.tables import game_sessions


@pytest.fixture(scope="module")
def churn_run(spark, small_tables):
    metrics = PM.churn_end_to_end(spark, small_tables).first()
    return metrics


def test_churn_model_quality_and_importances(spark, small_tables, churn_run):
    assert churn_run.roc_auc >= 0.95
    for c in ["accuracy", "precision_0", "recall_0", "precision_1", "recall_1"]:
        assert 0.0 <= churn_run[c] <= 1.0
    imp = PM.churn_feature_importance(spark, small_tables).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == [1, 2, 3, 4, 5]


def test_churn_metrics_by_tier(spark, small_tables, churn_run):
    tiers = PM.churn_metrics_by_tier(spark, small_tables).collect()
    assert sum(t.n_rows for t in tiers) == churn_run.n_valid
    assert all(0 <= t.accuracy <= 1 and 0 <= t.mean_proba <= 1 for t in tiers)
    # the lowest tier is exactly the churned fifth, so no tier has both labels
    assert all(t.roc_auc is None for t in tiers)
    assert tiers[0].mean_proba > 0.5 > tiers[-1].mean_proba


def test_churn_permutation_importance(spark, small_tables, churn_run):
    rows = PM.churn_permutation_importance(spark, small_tables).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].feature == "total_playtime_value" and rows[0].mean_drop > 0.05
    assert all(r.std_drop >= 0 for r in rows) and sum(r.importance for r in rows) == pytest.approx(1.0)


def test_churn_scores_survive_save_and_load(spark, small_tables, scratch_dir, churn_run):
    model = PM.churn_model(spark, small_tables, PM.churn_dir(spark, small_tables))
    churn = PM.saved_players(spark, PM.churn_dir(spark, small_tables))
    before = {r.user_id: r.y_proba for r in M.score(model, churn, "churned").collect()}
    save_model(model, None, scratch_dir + "/m")
    after = {r.user_id: r.y_proba for r in M.score(load_model(scratch_dir + "/m"), churn, "churned").collect()}
    assert before == after
    assert all(0.0 <= p <= 1.0 for p in before.values())
    assert model_features(model) == ["total_playtime_value", "sessions", "unique_games",
                                     "avg_session_length", "playtime_per_game"]


def test_scoring_fails_without_a_feature(spark, small_tables, churn_run):
    model = PM.churn_model(spark, small_tables, PM.churn_dir(spark, small_tables))
    churn = PM.saved_players(spark, PM.churn_dir(spark, small_tables)).drop("sessions")
    with pytest.raises(ValueError, match="sessions"):
        M.score(model, churn, "churned")


def test_exact_auc_equals_mllib_unbinned(spark, small_tables, churn_run):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    model = PM.churn_model(spark, small_tables, PM.churn_dir(spark, small_tables))
    raw = model.transform(PM.saved_players(spark, PM.churn_dir(spark, small_tables)))
    ours = E.roc_auc(M.score(model, PM.saved_players(spark, PM.churn_dir(spark, small_tables)), "churned")).first().roc_auc
    theirs = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="probability",
                                           numBins=0).evaluate(raw.withColumn("churned", F.col("churned").cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_continuation_pipeline_end_to_end(spark, small_tables):
    m = PM.continuation_end_to_end(spark, small_tables).first()
    rows = PM.continuation_features(spark, small_tables).count()
    assert m.n_train + m.n_valid == rows
    assert 0.6 <= m.roc_auc <= 1.0
    split_a = sorted(map(tuple, PM.continuation_split(spark, small_tables).collect()))
    again = PM.continuation_end_to_end(spark, small_tables, build_features=False).first()
    assert again.n_valid == m.n_valid
    split_b = sorted(map(tuple, PM.continuation_split(spark, small_tables).collect()))
    assert split_a == split_b
    scored = PM.continuation_scoring(spark, small_tables)
    assert scored.count() == rows
    assert scored.where((F.col("y_proba") < 0) | (F.col("y_proba") > 1)).count() == 0
    buckets = PM.continuation_metrics_by_episode_bucket(spark, small_tables).collect()
    assert sum(b.n_rows for b in buckets) == m.n_valid
    perm = PM.continuation_permutation_importance(spark, small_tables, repeats=2).collect()
    assert sorted(r.feature for r in perm) == sorted(X.FEATURES)
    assert all(r.std_drop >= 0 for r in perm)
    both = PM.compare_importances(spark, small_tables).collect()
    for ds in ("viewing", "play"):
        assert sum(r.importance for r in both if r.dataset == ds) == pytest.approx(1.0)


def test_forecast_covers_every_viewer_of_every_item(spark, small_tables):
    rows = PM.next_episode_forecast(spark, small_tables).collect()
    pairs = PM.continuation_features(spark, small_tables).select("user_id", "item_id").distinct().count()
    assert sum(r.viewers for r in rows) == pairs
    assert all(0 <= r.expected_continuing <= r.viewers for r in rows)


def test_forest_keeps_nodes_between_levels_and_grows_the_same_trees(spark):
    drawn = [F.pmod(F.xxhash64("id", F.lit(c)), F.lit(50)).alias(c) for c in "ab"]
    rows = spark.range(2000).select("id", *drawn).withColumn("label", (F.col("a") * F.col("b") > 600).cast("int"))
    pipeline = M.churn_pipeline(["a", "b"], "label", num_trees=5)
    forest = pipeline.getStages()[-1]
    assert forest.getCacheNodeIds()
    kept = pipeline.fit(rows).stages[-1].toDebugString
    forest.setCacheNodeIds(False)
    assert kept.split("\n", 1)[1] == pipeline.fit(rows).stages[-1].toDebugString.split("\n", 1)[1]


def test_inactivity_model_learns_who_stays_away(spark, tables):
    row = PM.inactivity_churn_end_to_end(spark, tables).first()
    players = sessions.inactivity_churn_features(spark, tables)
    assert row.n_train + row.n_valid == players.count()
    assert row.roc_auc >= 0.6 and 0 <= row.precision_1 <= 1 and row.cutoff is not None


def test_players_at_risk_are_the_active_ones(spark, small_tables):
    rows = PM.players_at_risk(spark, small_tables).collect()
    log = D.known_sessions(game_sessions(spark, small_tables)).toPandas()
    last = log.groupby("user_id").started_at.max()
    active = last[last > log.started_at.max() - pd.Timedelta(hours=720)]
    assert {r.user_id for r in rows} == set(active.index) and all(0 <= r.churn_probability <= 1 for r in rows)
    assert {r.user_id: r.sessions for r in rows} == log.groupby("user_id").size()[active.index].to_dict()
