"""Model jobs: the next-episode (continuation) and churn pipelines, scoring,
importances and per-bucket validation metrics.

Both pipelines write every table they build (catalog, episodes, features,
sessions, churn dataset) and the fitted model with its ordered feature list
and validation metrics below the shared working folder, replacing earlier
outputs. The split is a keyed hash of each row's identity, so a rerun after
a stop reproduces it exactly. Jobs that need a fitted model load the saved
one and fit it only when none is saved yet, so each model is trained once
per input folder and shared by every job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as E
from ..operators import features as X
from ..operators import models as M
from ..operators import play as P
from ..operators import sampling as R
from ..operators import sessions as D
from ..session import checkpointed, ensure_checkpoint_dir, saved_dir
from ..sources.sinks import load_metrics, load_model, model_exists, path_exists, save_model, write_table
from ..sources.tables import game_sessions, play_records, watch_events
from .catalog import write_catalog
from .params import median_player

SPLIT_KEYS = ["event_id", "user_prev_episodes"]


def continuation_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the next-episode model of the present viewing log is kept, with its tables."""
    return saved_dir(spark, tables_dir, "continuation", "watch_events")


def churn_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the churn model of the present play log is kept, with its tables."""
    return saved_dir(spark, tables_dir, "play", "play_records")


# ---------------------------------------------------------------- continuation

def build_continuation_dataset(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Write the continuation dataset and the quarantined incomplete rows below ``folder``."""
    logs = watch_events(spark, tables_dir)
    write_table(X.incomplete_rows(logs), f"{folder}/quarantine")
    return spark.read.parquet(write_table(X.continuation_dataset(logs), f"{folder}/dataset"))


def continuation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-episode modeling table: each complete event with item
    aggregates and the viewer's prior history."""
    return build_continuation_dataset(spark, tables_dir, continuation_dir(spark, tables_dir))


def saved_dataset(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The continuation dataset below ``folder``, built when it is missing."""
    if not path_exists(spark, f"{folder}/dataset/_SUCCESS"):
        return build_continuation_dataset(spark, tables_dir, folder)
    return spark.read.parquet(f"{folder}/dataset")


def split_continuation(dataset: DataFrame, seed: int = 42) -> DataFrame:
    """80/20 split within each label class, keyed on each row's identity."""
    return R.stratified_split(dataset, X.LABEL, SPLIT_KEYS, 0.2, seed)


def continuation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation tags of the continuation dataset rows."""
    # written once: the split reads the rows for its rank ranges, class sizes and tags
    split = split_continuation(checkpointed(X.continuation_dataset(watch_events(spark, tables_dir))))
    return split.select("event_id", "user_id", "item_id", "label_next_episode", "split")


def _binary_summary(pred: DataFrame, n_train: int) -> DataFrame:
    metrics = E.binary_metrics(pred)
    auc = E.roc_auc(pred).select("roc_auc").scalar()
    return metrics.select(F.lit(n_train).cast("bigint").alias("n_train"),
                          F.col("n_rows").alias("n_valid"), "accuracy", "precision", "recall", "f1",
                          auc.alias("roc_auc"))


def continuation_end_to_end(spark: SparkSession, tables_dir: str, build_features: bool = True,
                            seed: int = 42, folder: str | None = None) -> DataFrame:
    """Catalog, features, stratified split, boosted-tree model, validation
    metrics and the saved model. With ``build_features=False`` the run
    trains on the continuation dataset saved by an earlier run."""
    ensure_checkpoint_dir(spark)
    folder = folder or continuation_dir(spark, tables_dir)
    if build_features:
        write_catalog(spark, tables_dir)
        dataset = build_continuation_dataset(spark, tables_dir, folder)
    else:
        dataset = spark.read.parquet(f"{folder}/dataset")
    split = spark.read.parquet(write_table(split_continuation(dataset, seed), f"{folder}/split"))
    train, valid = split.where(F.col("split") == "train"), split.where(F.col("split") == "valid")
    model = M.continuation_pipeline(X.FEATURES, X.LABEL, seed).fit(train)
    n_train = train.count()
    metrics = _binary_summary(M.score(model, valid, X.LABEL), n_train)
    save_model(model, metrics, f"{folder}/model")
    return load_metrics(spark, f"{folder}/model")


def continuation_model(spark: SparkSession, tables_dir: str, folder: str) -> PipelineModel:
    """The next-episode model below ``folder``, fitted when it is missing."""
    if not model_exists(spark, f"{folder}/model"):
        continuation_end_to_end(spark, tables_dir, folder=folder)
    return load_model(f"{folder}/model")


def continuation_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of the continuation dataset with the saved model."""
    folder = continuation_dir(spark, tables_dir)
    model = continuation_model(spark, tables_dir, folder)
    scored = M.score(model, saved_dataset(spark, tables_dir, folder), X.LABEL)
    return scored.select("event_id", "user_id", "item_id", "episode_number", "y_true", "y_proba", "y_pred")


def next_episode_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers whose latest event of an item is at each episode, and how many of
    them the saved model expects to go on to the next one.

    Only the latest event of each viewer and item is scored; copies of that event
    count once.
    """
    folder = continuation_dir(spark, tables_dir)
    model = continuation_model(spark, tables_dir, folder)
    order = F.struct("watch_start_time", "event_id", "user_prev_episodes")
    latest = (saved_dataset(spark, tables_dir, folder).groupBy("user_id", "item_id")
              .agg(F.max_by(F.struct(*X.FEATURES), order).alias("_latest")).select("user_id", "item_id", "_latest.*"))
    return M.score(model, latest, None).groupBy("item_id", "episode_number").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("y_proba").alias("expected_continuing"))


def _validation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/split").where(F.col("split") == "valid")


def continuation_metrics_by_episode_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation accuracy and AUC of the saved model per episode bucket."""
    folder = continuation_dir(spark, tables_dir)
    model = continuation_model(spark, tables_dir, folder)
    return E.metrics_by_episode_bucket(M.score(model, _validation_rows(spark, folder), X.LABEL))


def continuation_calibration(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Calibrate the saved model's probabilities, and show how well they then match.

    One half of the validation rows fits the calibrator, which is saved beside the
    model; the other half judges it.
    """
    folder = continuation_dir(spark, tables_dir)
    model = continuation_model(spark, tables_dir, folder)
    scored = M.score(model, _validation_rows(spark, folder), X.LABEL).select(*SPLIT_KEYS, "y_true", "y_proba")
    halves = checkpointed(R.stratified_split(checkpointed(scored), "y_true", SPLIT_KEYS, 0.5, seed, "calibrate"))
    calibrator = M.fit_calibrator(halves.where(F.col("split") == "train"))
    calibrator.write().overwrite().save(f"{folder}/calibrator")
    return E.reliability_table(calibrator.transform(halves.where(F.col("split") == "valid")), "y_proba", "calibrated")


def continuation_permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 10,
                                        seed: int = 42) -> DataFrame:
    """AUC lost per shuffled feature on the validation rows, ranked."""
    folder = continuation_dir(spark, tables_dir)
    model = continuation_model(spark, tables_dir, folder)
    rows = _validation_rows(spark, folder)
    return M.permutation_importance(model, rows, X.LABEL, SPLIT_KEYS, repeats, seed)


def continuation_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the saved next-episode model."""
    return M.feature_importance(continuation_model(spark, tables_dir, continuation_dir(spark, tables_dir)), spark)


# ----------------------------------------------------------------------- churn

def _fit_churn_model(players: DataFrame, features: list[str], folder: str, seed: int) -> DataFrame:
    """Split the players, fit and save the forest below ``folder``, and return
    its metrics on the players it was not fitted on."""
    spark = players.sparkSession
    write_table(R.stratified_split(players, "churned", ["user_id"], 0.2, seed), f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    train = split.where(F.col("split") == "train").persist()
    valid = split.where(F.col("split") == "valid")
    model = M.churn_pipeline(features, "churned", seed).fit(train)
    n_train = train.count()
    train.unpersist()
    pred = M.score(model, valid, "churned")
    auc = E.roc_auc(pred).select("roc_auc").scalar()

    def pick(label, col):
        return F.max(F.when(F.col("label") == label, F.col(col)))
    metrics = E.classification_report(pred).agg(
        pick("accuracy", "support").alias("n_valid"), pick("accuracy", "f1").alias("accuracy"),
        pick("0", "precision").alias("precision_0"), pick("0", "recall").alias("recall_0"),
        pick("1", "precision").alias("precision_1"), pick("1", "recall").alias("recall_1"),
    ).select(F.lit(n_train).cast("bigint").alias("n_train"), "n_valid",
             "accuracy", "precision_0", "recall_0", "precision_1", "recall_1", auc.alias("roc_auc"))
    save_model(model, metrics, f"{folder}/model")
    return load_metrics(spark, f"{folder}/model")


def churn_end_to_end(spark: SparkSession, tables_dir: str, seed: int = 42, folder: str | None = None) -> DataFrame:
    """Raw play log to a saved random-forest churn model and its validation metrics."""
    ensure_checkpoint_dir(spark)
    folder = folder or churn_dir(spark, tables_dir)
    records = play_records(spark, tables_dir)
    users = P.user_totals(spark.read.parquet(write_table(P.play_ingestion(records), f"{folder}/sessions")))
    players = P.churn_label(users).select("user_id", *P.CHURN_FEATURES, "churned")
    churn = spark.read.parquet(write_table(players, f"{folder}/churn_dataset")).dropna(subset=["churned"])
    return _fit_churn_model(churn, P.CHURN_FEATURES, folder, seed)


def inactivity_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the inactivity model of the present dated play log is kept."""
    return saved_dir(spark, tables_dir, "inactivity", "game_sessions")


def inactivity_churn_end_to_end(spark: SparkSession, tables_dir: str, seed: int = 42,
                                folder: str | None = None) -> DataFrame:
    """Dated play sessions to a saved forest that tells which players stay away
    for 30 days, and its metrics on players it was not fitted on."""
    ensure_checkpoint_dir(spark)
    sessions = D.known_sessions(game_sessions(spark, tables_dir))
    folder = folder or inactivity_dir(spark, tables_dir)
    write_table(D.inactivity_features(sessions), f"{folder}/players")
    metrics = _fit_churn_model(spark.read.parquet(f"{folder}/players"), D.INACTIVITY_FEATURES, folder, seed)
    return metrics.select(D.inactivity_cutoff(sessions).alias("cutoff"), "*")


def players_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each active player is to stay away for the next 30 days, by the saved
    inactivity model. Players who have been away that long already are left out."""
    folder = inactivity_dir(spark, tables_dir)
    if not model_exists(spark, f"{folder}/model"):
        inactivity_churn_end_to_end(spark, tables_dir, folder=folder)
    sessions = D.known_sessions(game_sessions(spark, tables_dir))
    today = sessions.agg(F.max("started_at")).scalar()
    active = D.inactivity_features(sessions, cutoff=today).where(F.col("idle_days") < D.AWAY_DAYS)
    return M.score(load_model(f"{folder}/model"), active, None).select(
        "user_id", *D.INACTIVITY_FEATURES, F.col("y_proba").alias("churn_probability"))


def churn_model(spark: SparkSession, tables_dir: str, folder: str) -> PipelineModel:
    """The churn model below ``folder``, fitted when it is missing."""
    if not model_exists(spark, f"{folder}/model"):
        churn_end_to_end(spark, tables_dir, folder=folder)
    return load_model(f"{folder}/model")


def saved_players(spark: SparkSession, folder: str) -> DataFrame:
    """The churn table that the model below ``folder`` was fitted with."""
    return spark.read.parquet(f"{folder}/churn_dataset")


def churn_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability and predicted label of every player."""
    folder = churn_dir(spark, tables_dir)
    model = churn_model(spark, tables_dir, folder)
    scored = M.score(model, saved_players(spark, folder), "churned")
    return scored.select("user_id", "y_true", "y_proba", "y_pred")


def churn_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the saved churn forest."""
    return M.feature_importance(churn_model(spark, tables_dir, churn_dir(spark, tables_dir)), spark)


def churn_metrics_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved churn model's validation accuracy and AUC within each playtime
    tier; a tier whose players all have one label has no AUC."""
    folder = churn_dir(spark, tables_dir)
    model = churn_model(spark, tables_dir, folder)
    valid = P.with_tiers(_validation_rows(spark, folder), saved_players(spark, folder))
    scored = M.score(model, valid, "churned")
    tier = ["tier_rank", "tier"]
    means = scored.groupBy(*tier).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("accuracy"),
        F.avg("y_proba").alias("mean_proba"))
    return means.join(E.roc_auc(scored, tier), tier).select(
        *tier, "n_rows", "accuracy", "roc_auc", "mean_proba").orderBy("tier_rank")


def churn_permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 10, seed: int = 42) -> DataFrame:
    """AUC lost per shuffled churn feature on the validation players, beside its impurity importance."""
    folder = churn_dir(spark, tables_dir)
    model = churn_model(spark, tables_dir, folder)
    lost = M.permutation_importance(model, _validation_rows(spark, folder), "churned", ["user_id"], repeats, seed)
    return lost.join(M.feature_importance(model, spark).select("feature", "importance"), "feature").select(
        "rank", "feature", "mean_drop", "std_drop", "importance").orderBy("rank")


def player_churn_probability(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    """One player's churn probability (default: a median player)."""
    folder = churn_dir(spark, tables_dir)
    model = churn_model(spark, tables_dir, folder)
    churn = saved_players(spark, folder)
    user_id = median_player(churn) if user_id is None else user_id
    one = churn.where(F.col("user_id") == F.lit(user_id))
    return M.score(model, one, "churned").select("user_id", "churned", F.col("y_proba").alias("churn_probability"))


def sample_churn_predictions(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of players with features, label and prediction."""
    folder = churn_dir(spark, tables_dir)
    model = churn_model(spark, tables_dir, folder)
    sample = R.sample_rows(saved_players(spark, folder), n, key="user_id", seed=seed)
    scored = M.score(model, sample, "churned")
    return scored.select("user_id", *P.CHURN_FEATURES, "churned", "y_pred", "y_proba")


def compare_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both saved models' impurity importances, each ranked within its dataset."""
    viewing = continuation_feature_importance(spark, tables_dir).select(F.lit("viewing").alias("dataset"), "*")
    return viewing.unionByName(churn_feature_importance(spark, tables_dir).select(F.lit("play").alias("dataset"), "*"))
