"""Plan checks: no Python evaluation in the jobs, filters and column
pruning reach the Parquet scan, and no event-sized window or sort runs in a
single partition."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from stayline.plans import evaluation, models, play, viewing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def plans(monkeypatch):
    """Run a job and return the plans of all it wrote, and of its result."""
    def run(job, *args):
        seen = []
        checkpoint, parquet = DataFrame.checkpoint, DataFrameWriter.parquet
        monkeypatch.setattr(DataFrame, "checkpoint",
                            lambda df, *a, **k: (seen.append(plan_of(df)), checkpoint(df, *a, **k))[1])
        monkeypatch.setattr(DataFrameWriter, "parquet",
                            lambda w, *a, **k: (seen.append(plan_of(w._df)), parquet(w, *a, **k))[1])
        result = job(*args)
        return [*seen, plan_of(result)]
    return run


@pytest.mark.parametrize("job", [viewing.retention_by_episode, viewing.cohort_survival,
                                 viewing.item_leaderboard, play.churn_features, evaluation.baseline_roc_auc,
                                 evaluation.baseline_roc_curve, models.continuation_split])
def test_no_python_evaluation(spark, tables, plans, job):
    plan = "\n".join(plans(job, spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filter_and_pruning_reach_the_scan(spark, tables):
    plan = plan_of(viewing.item_retention(spark, tables))
    assert "PushedFilters: [IsNotNull(item_id), EqualTo(item_id," in plan
    scan = plan_of(viewing.retention_by_episode(spark, tables))
    assert "ReadSchema: struct<episode_number:bigint,label_next_episode:bigint>" in scan


@pytest.mark.parametrize("job", [evaluation.baseline_roc_auc, evaluation.baseline_pr_curve,
                                 models.continuation_split, models.continuation_features])
def test_no_single_partition_window_over_events(spark, tables, plans, job):
    """A window without partition keys may only run over the small table of
    per-range totals (ordered by the range index), never over event rows."""
    windows = [line for plan in plans(job, spark, tables) for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        keys_and_order = line.split("], [")[1:]
        if all(" ASC " in part or " DESC " in part for part in keys_and_order):
            assert keys_and_order[-1].startswith("_range"), line


def test_the_split_shuffles_no_full_row(spark, tables, capsys):
    """Only counts and the keys of the rows near the cutoff are exchanged."""
    models.split_continuation(models.continuation_features(spark, tables)).explain("formatted")
    formatted = capsys.readouterr().out
    exchanged = re.findall(r"\) (?:Broadcast)?Exchange.*\nInput \[\d+\]: (.*)", formatted)
    assert exchanged
    assert not [columns for columns in exchanged if "user_id" in columns]
