"""Data layers under an output location, each with its own store and catalog database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.plans import views
from holdings_spark.schemas import CATALOGS, DATED_TABLES
from holdings_spark.sources.store import Store

FINAL, VIEWS = "final", "views"


@dataclass(frozen=True)
class Layers:
    """Layers stored as subdirectories of ``location``, with database names sharing a ``prefix``."""

    spark: SparkSession
    location: str
    prefix: str = ""

    @classmethod
    def around(cls, store: Store) -> "Layers | None":
        """Return the parent layers if ``store`` is a final layer with published views, else None."""
        location, _, layer_name = store.location.rpartition("/")
        views_commit = Store(store.spark, f"{location}/{VIEWS}").latest("built_from")
        if layer_name == FINAL and views_commit:
            return cls(store.spark, location, views_commit.database.removesuffix(VIEWS))
        return None

    def store(self, layer: str) -> Store:
        return Store(
            self.spark, f"{self.location.rstrip('/')}/{layer}", self.prefix + layer
        )

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a published table or view from the layer's catalog database."""
        return self.spark.table(f"`{self.prefix}{layer}`.{name}")

    def publish_views(self) -> None:
        """Refresh the eight portfolio views from the final layer.

        The five current-date views are materialized so dashboards do not recompute them on every
        request. All eight are also registered as temporary views in this session.
        """
        final_store = self.store(FINAL)
        views_store = self.store(VIEWS)
        source_commits = {
            table: final_store.commits_of(table) for table in (*DATED_TABLES, *CATALOGS)
        }
        views_commit = views_store.latest("built_from")
        if views_commit and views_commit.notes["built_from"] == source_commits:
            views_store.register()
        else:
            with views_store.commit(built_from=source_commits) as commit:
                current = views.portfolio_current(self.spark, final_store.location)
                commit.replace_all(
                    views.build_summary_views(
                        commit.replace(views.CURRENT_VIEW, current)
                    )
                )
        views.define_history_views(self.spark, self.prefix + FINAL, self.prefix + VIEWS)
        for name in views.VIEWS:
            self.table(VIEWS, name).createOrReplaceTempView(name)
