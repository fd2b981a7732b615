"""Common interface for training, saving, backtesting and forecasting with model families."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from storecast.config import DEFAULTS, Settings
from storecast.operators.future import OBSERVED_COLUMNS, get_forecast_origins
from storecast.operators.series import series_keys
from storecast.operators.splits import with_ready_flag, with_split
from storecast.runtime import cached, materialize
from storecast.sources.table import Table
from storecast.sources.workspace import Workspace


@dataclass(frozen=True)
class History:
    """Training inputs: the full ``panel``, the train/test ``days`` of its ready series, and store attributes."""

    panel: DataFrame
    days: DataFrame
    stores: DataFrame
    settings: Settings

    @property
    def keys(self) -> list[str]:
        """The columns that identify a series."""
        return series_keys(self.panel)

    @property
    def origins(self) -> DataFrame:
        """The most recent days of each ready series, covering the longest model lookback."""
        return get_forecast_origins(self.days, self.settings.lead_in)


@contextmanager
def cached_history(
    panel: DataFrame, stores: DataFrame, settings: Settings = DEFAULTS
) -> Iterator[History]:
    """Yield a cached history, so cleaning and shuffling run once regardless of how many models read it."""
    projected = panel.select(
        *series_keys(panel),
        "sale_date",
        "day_index",
        "n_days",
        "sales",
        *OBSERVED_COLUMNS,
    )
    stores = materialize(stores, "stores")
    with cached(
        with_ready_flag(projected, stores, settings), by=series_keys(panel)
    ) as flagged:
        yield History(
            flagged, with_split(flagged.filter("is_ready"), settings), stores, settings
        )


@dataclass(frozen=True)
class ModelFamily(ABC):
    """Base class for fitted models of one type. ``table`` has one row of model parameters and state per series."""

    name: ClassVar[str]

    table: DataFrame
    settings: Settings

    @classmethod
    @abstractmethod
    def fit(cls, history: History) -> Self:
        """Fit models for all ready series on their training days."""

    @abstractmethod
    def backtest(self, history: History) -> DataFrame:
        """Return forecast paths over the test days, one per series and ``mode``."""

    @abstractmethod
    def paths(self, specs: DataFrame, stores: DataFrame) -> DataFrame:
        """Return one path per forecast spec (series and ``scenario``), using the current model state."""

    def advance(self, days: DataFrame) -> Self:
        """Return the models updated with previously unseen days. This is a no-op for stateless models."""
        return self

    def forecast(self, history: History, specs: DataFrame) -> DataFrame:
        """Forecast a path for each spec from the end of the history, without refitting."""
        return self.advance(history.days).paths(specs, history.stores)

    @classmethod
    def storage(cls, workspace: Workspace) -> Table:
        """Return the table that stores this family's models."""
        return workspace.table(f"models/{cls.name}")

    def save(self, workspace: Workspace) -> None:
        """Upsert the models by series key and save their settings."""
        storage = self.storage(workspace)
        if (
            storage.exists()
            and Settings.from_dict(storage.properties()).model_layout
            != self.settings.model_layout
        ):
            raise ValueError(
                f"{storage.path} holds models with other inputs or another shape; use a new folder"
            )
        storage.upsert(self.table, series_keys(self.table), asdict(self.settings))

    @classmethod
    def load(cls, workspace: Workspace, last_run_only: bool = False) -> Self:
        """Load all saved models of this family, or only those saved by the workspace's run."""
        storage = cls.storage(workspace)
        table = storage.read_last_write() if last_run_only else storage.read()
        return cls._restore(table, Settings.from_dict(storage.properties()), workspace)

    @classmethod
    def _restore(
        cls, table: DataFrame, settings: Settings, workspace: Workspace
    ) -> Self:
        return cls(table, settings)
