"""Dashboard sessions: one loaded log, scored table and model serving every
page, each page recomputed from its widget values.

A session persists the inputs it is built from (the viewing log or the
churn table) so that switching pages or changing a widget re-plans only the
small page query. Each page method returns a DataFrame; nothing is
collected until the caller renders it.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts as C
from ..operators import evaluation as E
from ..operators import features as X
from ..operators import models as M
from ..operators import play as P
from ..operators import stats as S
from ..operators import viewing as V
from ..session import checkpointed
from ..sources.tables import watch_events
from . import compare as CMP
from . import models as PM
from .params import busiest_episode, busiest_item, median_player


class ViewingDashboard:
    """The viewing dashboard's seven pages."""

    PAGES = ["overview", "retention", "binge", "top_items", "cohorts", "engagement", "model", "importances",
             "predictions"]

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.logs = watch_events(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
        folder = PM.continuation_dir(spark, tables_dir)
        self.model = PM.continuation_model(spark, tables_dir, folder)
        dataset = PM.saved_dataset(spark, tables_dir, folder)
        self.scored = M.score(self.model, dataset, X.LABEL).persist(StorageLevel.MEMORY_AND_DISK)

    def overview(self) -> DataFrame:
        return V.viewing_overview(self.logs)

    def retention(self, item_id: int | None = None) -> DataFrame:
        rows = self.logs if item_id is None else self.logs.where(F.col("item_id") == F.lit(item_id))
        return V.retention_by_episode(rows)

    def binge(self, item_id: int | None = None) -> DataFrame:
        rows = self.logs if item_id is None else self.logs.where(F.col("item_id") == F.lit(item_id))
        return V.binge_depth_distribution(V.binge_depth(rows))

    def top_items(self, n: int = 5) -> DataFrame:
        if not 3 <= n <= 15:
            raise ValueError("the top-items widget allows 3 to 15 items")
        return V.top_item_retention(self.logs, n)

    def cohorts(self, dates=None) -> DataFrame:
        return C.select_cohorts(C.cohort_survival(self.logs), dates)

    def engagement(self) -> DataFrame:
        return V.engagement_vs_volume(self.logs)

    def model_performance(self) -> DataFrame:
        return E.binary_metrics(self.scored).join(E.roc_auc(self.scored).select("roc_auc"))

    def importances(self) -> DataFrame:
        return M.feature_importance(self.model, self.spark)

    def predictions(self, item_id: int | None = None, episode_number: int | None = None,
                    n: int = 20) -> DataFrame:
        item_id = busiest_item(self.logs) if item_id is None else item_id
        episode_number = busiest_episode(self.logs, item_id) if episode_number is None else episode_number
        rows = self.scored.where((F.col("item_id") == F.lit(item_id))
                                 & (F.col("episode_number") == F.lit(episode_number)))
        return rows.orderBy("event_id").limit(n)

    def page(self, name: str) -> DataFrame:
        return {"overview": self.overview, "retention": self.retention, "binge": self.binge,
                "top_items": self.top_items, "cohorts": self.cohorts, "engagement": self.engagement,
                "model": self.model_performance, "importances": self.importances,
                "predictions": self.predictions}[name]()

    def close(self) -> None:
        self.logs.unpersist()
        self.scored.unpersist()


class PlayDashboard:
    """The play dashboard's four pages and the comparison dashboard."""

    PAGES = ["overview", "tiers", "model", "player", "distributions", "rates", "importances"]

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        folder = PM.churn_dir(spark, tables_dir)
        self.model = PM.churn_model(spark, tables_dir, folder)
        self.churn = PM.saved_players(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
        self.tiered = P.playtime_tiers(self.churn).persist(StorageLevel.MEMORY_AND_DISK)

    def overview(self, bins: int = 50) -> DataFrame:
        return S.equal_width_histogram(self.churn, "total_playtime_value", bins, "players")

    def tiers(self) -> DataFrame:
        return P.tier_report(self.churn)

    def model_page(self) -> DataFrame:
        return M.feature_importance(self.model, self.spark)

    def player(self, user_id: int | None = None) -> DataFrame:
        user_id = median_player(self.churn) if user_id is None else user_id
        return P.player_profile(self.tiered, self.churn, user_id)

    def compared(self, what: str) -> DataFrame:
        """A table of the comparison dashboard."""
        if what == "importances":
            return PM.compare_importances(self.spark, self.tables_dir)
        compare = {"distributions": CMP.compare_distributions, "rates": CMP.compare_rates}[what]
        return compare(self.spark, self.tables_dir, churn=self.churn)

    def page(self, name: str) -> DataFrame:
        pages = {"overview": self.overview, "tiers": self.tiers, "model": self.model_page, "player": self.player}
        return pages[name]() if name in pages else self.compared(name)

    def close(self) -> None:
        self.tiered.unpersist()
        self.churn.unpersist()


def _served(dashboard) -> DataFrame:
    """Every page with its default widgets: a row per figure row, as JSON.

    The pages are computed and written before the dashboard's caches go.
    """
    try:
        pages = [dashboard.page(name).select(F.lit(name).alias("page"), F.to_json(F.struct("*")).alias("figures"))
                 for name in dashboard.PAGES]
        return checkpointed(reduce(DataFrame.unionByName, pages))
    finally:
        dashboard.close()


def viewing_dashboard_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of all pages of the viewing dashboard, from one session."""
    return _served(ViewingDashboard(spark, tables_dir))


def play_dashboard_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of all pages of the play and comparison dashboards."""
    return _served(PlayDashboard(spark, tables_dir))
