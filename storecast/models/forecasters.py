"""Serving state used to forecast trained series between training runs.

A series' *forecaster* is one row with its three models, their model cards and its most recent days, so forecasting
doesn't read the full history. A single upsert replaces the whole row, so a series' models, best-model selection and
prediction intervals always come from the same training run, even if a job is interrupted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.config import Settings
from storecast.models.family import History
from storecast.models.sarima import SarimaModels
from storecast.models.sequence import SequenceModels
from storecast.models.suite import ModelSuite
from storecast.models.trees import ENSEMBLE_TABLE, TreeModels
from storecast.operators.cleaning import deduplicate_by_day
from storecast.operators.forecasts import with_model_cards
from storecast.operators.future import (
    OBSERVED_COLUMNS,
    get_forecast_origins,
    build_forecast_specs,
)
from storecast.operators.panel import CHART_DAYS, build_daily_panel
from storecast.operators.series import nest_non_key_columns, select_stores, series_keys
from storecast.runtime import materialize
from storecast.sources.workspace import Workspace

_TABLE = "forecasters"
_DAILY_COLUMNS = (*OBSERVED_COLUMNS, "sales")


def _recent_history(panel: DataFrame, settings: Settings) -> DataFrame:
    return get_forecast_origins(
        panel, max(settings.lead_in, CHART_DAYS), _DAILY_COLUMNS
    )


@dataclass(frozen=True)
class Forecasters:
    """Forecaster ``records``, one per series, and the tree ``ensembles`` they reference."""

    records: DataFrame
    ensembles: DataFrame
    settings: Settings

    @classmethod
    def assemble(
        cls, history: History, models: ModelSuite, cards: DataFrame
    ) -> Forecasters:
        """Build forecasters for newly trained series, with model state advanced to the end of their history."""
        keys = history.keys
        cards_by_series = (
            nest_non_key_columns(cards, "card")
            .groupBy(*keys)
            .agg(F.collect_list("card").alias("cards"))
        )
        records = _recent_history(history.days, history.settings).join(
            cards_by_series, keys
        )
        for family in models.advance(history.days):
            records = records.join(
                nest_non_key_columns(family.table, family.name), keys
            )
        return cls(records, models.gbt.ensembles, history.settings)

    @classmethod
    def load(
        cls,
        workspace: Workspace,
        selected_stores: DataFrame | Collection[int] | None = None,
    ) -> Forecasters:
        """Load the saved forecasters for the selected stores, or for all stores by default."""
        table = workspace.table(_TABLE)
        records = select_stores(table.read(), selected_stores)
        if len(table.live_folders()) > 1:
            # Each family reads its columns separately, so materialise the records to merge table versions only once.
            records = materialize(records, _TABLE)
        return cls(
            records,
            workspace.table(ENSEMBLE_TABLE).read(),
            Settings.from_dict(table.properties()),
        )

    @staticmethod
    def saved_trees(workspace: Workspace) -> TreeModels:
        """Load only the tree models of all saved forecasters."""
        table = workspace.table(_TABLE)
        records = table.read()
        ensembles = workspace.table(ENSEMBLE_TABLE).read()
        trees = records.select(*series_keys(records), f"{TreeModels.name}.*")
        return TreeModels(trees, Settings.from_dict(table.properties()), ensembles)

    @staticmethod
    def exist(workspace: Workspace) -> bool:
        """Return whether a training run has ever completed in the workspace."""
        return workspace.table(_TABLE).exists()

    def save(self, workspace: Workspace) -> Forecasters:
        """Upsert the forecasters by series key and return them as read back from the table."""
        table = workspace.table(_TABLE).upsert(
            self.records, self.keys, asdict(self.settings)
        )
        return replace(self, records=table.read_last_write())

    @property
    def keys(self) -> list[str]:
        """The columns that identify a series."""
        return series_keys(self.records)

    @property
    def cards(self) -> DataFrame:
        """One row per series and model, with its scores, residual quantiles and ``is_best`` flag."""
        return self.records.select(*self.keys, F.inline("cards"))

    @property
    def models(self) -> ModelSuite:
        """The SARIMA, sequence and tree model families."""
        sarima, sequence, gbt = (
            self.records.select(*self.keys, f"{name}.*") for name in ModelSuite._fields
        )
        trees = TreeModels(gbt, self.settings, self.ensembles)
        return ModelSuite(
            SarimaModels(sarima, self.settings),
            SequenceModels(sequence, self.settings),
            trees,
        )

    def paths(self, specs: DataFrame, stores: DataFrame) -> DataFrame:
        """Return a forecast path and model card for each spec (series, ``model``, ``scenario`` and ``horizon``)."""
        specs_with_history = self.records.select(
            *self.keys, "last_date", "recent"
        ).join(specs, self.keys)
        return with_model_cards(
            self.models.paths(specs_with_history, stores), self.cards
        )

    def standing_paths(
        self, stores: DataFrame, horizon: int, best_only: bool = False
    ) -> DataFrame:
        """Forecast with every model, or only each series' best model, repeating the last week's promotions."""
        cards = self.cards.filter("is_best") if best_only else self.cards
        return self.paths(
            build_forecast_specs(cards.select(*self.keys, "model"), horizon), stores
        )

    def recent_sales(self) -> DataFrame:
        """Return each series' recent daily sales for charts, newest first."""
        return self.records.select(
            *self.keys, F.slice("recent.sales", 1, CHART_DAYS).alias("recent_sales")
        )

    def take_in(self, days: DataFrame) -> Forecasters:
        """Apply new or corrected panel ``days`` and return the forecasters of the affected series.

        The update is idempotent and doesn't refit any models. Missing dates are treated as closed days.
        """
        keys = self.keys
        affected = replace(
            self,
            records=self.records.join(days.select(*keys).distinct(), keys, "left_semi"),
        )
        existing = affected.records.select(
            *keys, "last_date", F.posexplode("recent").alias("age", "day")
        ).select(
            *keys,
            F.date_sub("last_date", "age").alias("sale_date"),
            "day.*",
            F.lit(False).alias("is_new"),
        )
        updates = days.select(
            *keys, "sale_date", *_DAILY_COLUMNS, F.lit(True).alias("is_new")
        )
        panel = build_daily_panel(
            deduplicate_by_day(existing.unionByName(updates), F.desc("is_new"))
        )
        sarima = affected.models.sarima.revise(days).advance(days)
        records = (
            affected.records.drop("last_date", "recent", sarima.name)
            .join(_recent_history(panel, self.settings), keys)
            .join(nest_non_key_columns(sarima.table, sarima.name), keys)
        )
        return replace(self, records=records.select(*self.records.columns))
