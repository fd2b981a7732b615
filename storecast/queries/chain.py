"""Shared inputs for most queries."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from storecast.config import DEFAULTS, Settings
from storecast.models.benchmarks import Benchmarks
from storecast.models.family import History, cached_history
from storecast.models.trees import TreeFit, TreeModels
from storecast.operators.cleaning import (
    clean_metadata,
    clean_reports,
    repartition_by_series,
    filter_valid_reports,
)
from storecast.operators.panel import build_daily_panel, assess_store_readiness
from storecast.plans.training import train
from storecast.sources.raw_tables import RawTables
from storecast.sources.workspace import Workspace


class RetailChain(RawTables):
    """A retail chain's raw tables, and lazy views of them after cleaning."""

    def reports(self, table: str = "store_days") -> DataFrame:
        """Return one cleaned report per store and day."""
        return clean_reports(self.read(table))

    def gathered_reports(self) -> DataFrame:
        """Return the historical ``reports``, partitioned by store. Eagerly counts the stores."""
        return clean_reports(repartition_by_series(self.read("store_days")))

    def dated_rows(self) -> DataFrame:
        """Return all valid raw reports, for callers that need stores and dates but no deduplication."""
        return filter_valid_reports(self.read("store_days"))

    def stores(self) -> DataFrame:
        """Return one row of cleaned attributes per store."""
        return clean_metadata(self.read("store_meta"))

    def panel(self) -> DataFrame:
        """Return the gap-filled daily panel."""
        return build_daily_panel(self.reports())

    def readiness(self) -> DataFrame:
        """Return each store's modelling readiness status."""
        return assess_store_readiness(self.dated_rows(), self.stores())

    def ready_stores(self) -> DataFrame:
        """Return the ids of the stores that can be modelled."""
        return self.readiness().filter("status = 'ready'").select("store_id")

    def benchmarks(self) -> Benchmarks:
        """Return the benchmark models for the panel."""
        return Benchmarks.over(self.panel())

    def history(self, settings: Settings = DEFAULTS) -> AbstractContextManager[History]:
        """Return a context manager that caches the panel and store attributes for training."""
        return cached_history(
            build_daily_panel(self.gathered_reports()), self.stores(), settings
        )

    def trained(
        self, settings: Settings = DEFAULTS, fit_trees: TreeFit = TreeModels.fit
    ) -> Workspace:
        """Train models for all ready stores in a new workspace and return it."""
        workspace = Workspace.scratch(self.spark, "trained")
        with self.history(settings) as history:
            train(history, workspace, fit_trees)
        return workspace
