"""Every job with reference SQL returns the rows DuckDB returns for it."""

import os

import pytest

from stayline.plans import  evaluation, sessions, viewing


SORTED = ["cohort_date_list", "item_directory", "pick_lists"]


def test_estimated_reach_is_close_to_the_exact_one(spark, tables):
    exact = {r.item_id: (r.item_num_users, r.item_num_watch_events) for r in viewing.item_stats(spark, tables).collect()}
    estimated = evaluation.approx_item_reach(spark, tables).collect()
    assert len(estimated) == len(exact)
    for r in estimated:
        viewers, events = exact[r.item_id]
        assert r.events == events and r.approx_viewers == pytest.approx(viewers, rel=0.04, abs=1)


ODD_CASES = ["retention_by_episode", "item_stats", "viewer_cohorts", "cohort_survival", "play_ingestion",
             "churn_features", "playtime_tiers", "catalog_build", "episode_table", "top_tags",
             "continuation_features", "continuation_split", "baseline_roc_curve", "baseline_roc_auc",
             "engagement_quartile_summary", "playtime_box_by_tier", "sample_watch_events",
             "validate_watch_events", "item_score_weights", "catalog_envelope", "item_completion_funnel",
             "retention_by_tag", "title_consistency", "pick_lists", "cohort_survival_by_engagement",
             "depth_box_by_tier", "play_activity_windows", "player_spells", "play_cohort_survival",
             "inactivity_churn_features", "streaming_player_status", "player_vs_population",
             "player_lapse_survival", "streaming_play_spells"]
