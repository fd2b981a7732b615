"""A single interface to the three candidate model families."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.models.family import History, ModelFamily
from storecast.models.sarima import SarimaModels
from storecast.models.sequence import SequenceModels
from storecast.models.trees import TreeFit, TreeModels
from storecast.operators.evaluation import align_predictions, with_prediction_columns
from storecast.operators.series import series_keys, union_all
from storecast.runtime import run_concurrently
from storecast.sources.workspace import Workspace

_MODEL_FAMILIES = (SarimaModels, SequenceModels, TreeModels)


def predict_holdout(history: History, *families: ModelFamily) -> DataFrame:
    """Return each family's predictions for every test day in both modes, joined with the actual sales."""
    paths = union_all(
        family.backtest(history).withColumn("model", F.lit(family.name))
        for family in families
    )
    return with_prediction_columns(align_predictions(paths, history.days))


class ModelSuite(NamedTuple):
    """A seasonal ARIMA, a sequence model and boosted trees for each series."""

    sarima: SarimaModels
    sequence: SequenceModels
    gbt: TreeModels

    @classmethod
    def fit(
        cls,
        history: History,
        fit_trees: TreeFit = TreeModels.fit,
        workspace: Workspace | None = None,
    ) -> ModelSuite:
        """Fit all families concurrently, using ``fit_trees`` for the tree models.

        If a workspace is given, each family is saved as soon as it is fitted. Families already saved by the
        workspace's current run are loaded instead of refitted.
        """

        def fit_family(family: type[ModelFamily]) -> ModelFamily:
            if workspace and family.storage(workspace).written_by_this_run():
                return family.load(workspace, last_run_only=True)
            models = fit_trees(history) if family is TreeModels else family.fit(history)
            if workspace:
                models.save(workspace)
            return models

        return cls(
            *run_concurrently(
                history.panel.sparkSession,
                (partial(fit_family, family) for family in _MODEL_FAMILIES),
            )
        )

    @classmethod
    def load(cls, workspace: Workspace) -> ModelSuite:
        """Load all models saved in the workspace."""
        return cls(*(family.load(workspace) for family in _MODEL_FAMILIES))

    def advance(self, daily_df: DataFrame) -> ModelSuite:
        """Return the models updated with any observations they have not yet processed."""
        return ModelSuite(*(family.advance(daily_df) for family in self))

    def paths(self, requests: DataFrame, stores: DataFrame) -> DataFrame:
        """Forecast each request with the family in its ``model`` column, or all families if that column is absent."""

        def forecast_family(family: ModelFamily) -> DataFrame:
            if "model" not in requests.columns:
                return family.paths(requests, stores)
            subset = requests.filter(F.col("model") == family.name)
            return replace(
                family,
                table=family.table.join(subset, series_keys(subset), "left_semi"),
            ).paths(subset, stores)

        return union_all(
            forecast_family(family).withColumn("model", F.lit(family.name))
            for family in self
        )

    def forecast(self, history: History, requests: DataFrame) -> DataFrame:
        """Forecast each request from the end of the history."""
        return self.advance(history.days).paths(requests, history.stores)
