"""Changed tables, missing columns and values no model or count expects."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from stayline.functions.columns import truncated_count
from stayline.operators.evaluation import roc_curve
from stayline.operators.features import FEATURES, LABEL
from stayline.operators.models import continuation_pipeline, score
from stayline.operators.stats import describe_numeric
from stayline.plans import dashboard, models, play, viewing
from stayline.session import saved_dir
from stayline.sources.files import typed
from stayline.sources.tables import GAME_SESSIONS_SCHEMA, WATCH_EVENTS_SCHEMA, read_table, watch_events


def test_retention_matrix_keeps_every_title(spark, tables, scratch_dir):
    viewing.retention_matrix(spark, tables).write.parquet(f"{scratch_dir}/matrix")
    wide = spark.read.parquet(f"{scratch_dir}/matrix")
    cells = {(r.episode_number, name.split(" ", 1)[1]): value for r in wide.collect()
             for name, value in r.asDict().items() if name != "episode_number" and value is not None}
    assert cells == {(r.episode_number, r.item_title): r.continuation_rate
                     for r in viewing.top_item_retention(spark, tables).collect()}


def test_missing_column_fails_before_any_task(spark, scratch_dir):
    spark.range(3).withColumnRenamed("id", "user_id").write.parquet(f"{scratch_dir}/viewers.parquet")
    with pytest.raises(ValueError, match="engagement_level"):
        read_table(spark, scratch_dir, "viewers")


def test_changed_tables_get_a_new_folder_for_saved_models(spark, small_tables, scratch_dir):
    folder = f"{scratch_dir}/tables"
    os.mkdir(folder)
    for name in ("viewers", "watch_events"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", f"{folder}/{name}.parquet")
    before = saved_dir(spark, folder, "model", "viewers")
    shutil.copyfile(f"{small_tables}/viewers.parquet", f"{folder}/watch_events.parquet")  # another table
    assert saved_dir(spark, folder, "model", "viewers") == before
    shutil.copyfile(f"{small_tables}/show_entries.parquet", f"{folder}/viewers.parquet")
    assert saved_dir(spark, folder, "model", "viewers") != before


def test_huge_episode_count_is_unknown(spark):
    texts = spark.createDataFrame([("1e30",), ("12.5",)], "episodes string")
    assert [r[0] for r in texts.select(truncated_count("episodes")).collect()] == [None, 12]


def test_roc_curve_with_one_class(spark):
    scores = spark.createDataFrame([(0.2, 1), (0.7, 1)], "y_proba double, y_true bigint")
    points = roc_curve(scores).collect()
    assert points[-1].tpr == 1 and points[-1].fpr is None


def test_summary_of_an_empty_table(spark):
    row = describe_numeric(spark.range(0), ["id"]).collect()
    assert [(r.feature, r["count"], r["mean"]) for r in row] == [("id", 0, None)]


def test_items_without_a_known_propensity_are_scored(spark):
    rows = spark.range(60).select(*[(F.col("id") % (i + 2)).cast("double").alias(f) for i, f in enumerate(FEATURES)],
                                  (F.col("id") % 2).alias(LABEL))
    rows = rows.withColumn("item_mean_p_continue", F.when(F.col(FEATURES[0]) > 0, 0.4))
    pipeline = continuation_pipeline(FEATURES, LABEL)
    pipeline.getStages()[-1].setMaxIter(2)
    assert score(pipeline.fit(rows), rows, LABEL).filter("y_proba IS NOT NULL").count() == 60


@pytest.mark.parametrize("label", [0, 1])
def test_players_with_one_label_are_trained_on(spark, scratch_dir, label):
    hours = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    players = [(user, day) for user in range(40) for day in hours[:2 - label]] + [(99, hours[1])] * label
    rows = [(i, user, "made-up game", day, float(user % 7), day) for i, (user, day) in enumerate(players)]
    spark.createDataFrame(rows, GAME_SESSIONS_SCHEMA).write.parquet(f"{scratch_dir}/game_sessions.parquet")
    metrics = models.inactivity_churn_end_to_end(spark, scratch_dir).first()
    assert metrics.n_train + metrics.n_valid == 40 and metrics.accuracy == 1 and metrics.roc_auc is None


def test_approximate_top_games(spark, tables):
    exact = {r.game_name: r.records for r in play.top_games(spark, tables, 1_000_000).collect()}
    total = sum(exact.values())
    found = play.approx_top_games(spark, tables).collect()
    assert [r.rank for r in found] == list(range(1, len(found) + 1)) and len(found) <= 20
    assert all(abs(r.records - exact[r.game_name]) <= total / 1000 for r in found)
    assert {g for g, n in exact.items() if n > total / 100} <= {r.game_name for r in found}


def test_dashboard_serves_figures_and_frees_its_caches(spark, small_tables):
    rows = dashboard.play_dashboard_session(spark, small_tables).collect()
    assert {r.page for r in rows} == set(dashboard.PlayDashboard.PAGES)
    assert all(json.loads(r.figures) for r in rows)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("column, text", [("episode_number", "3.5"), ("user_id", "abc"), ("p_continue", "1d"),
                                          ("watch_start_time", "2024-13-01 00:00:00")])
def test_text_that_does_not_fit_its_type_fails(spark, small_tables, column, text):
    log = watch_events(spark, small_tables)
    as_text = log.select(*[F.col(c).cast("string").alias(c) for c in log.columns])
    with pytest.raises(Exception, match=f"column {column} takes"):
        typed(as_text.withColumn(column, F.lit(text)), WATCH_EVENTS_SCHEMA).collect()
