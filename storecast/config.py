"""Settings shared by feature engineering, training and forecasting."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

DAYS_PER_WEEK = 7

# Model families, in tie-break order.
MODELS = ("sarima", "sequence", "gbt")

SEQUENCE_FORMS = ("ridge", "recurrent")

# Test prediction modes: one-step uses all prior actuals; recursive uses training data and the model's own predictions.
MODES = ("one_step", "recursive")

# Future promotion scenarios: repeat the store's last week, no promotions, or a promotion every day.
SCENARIOS = ("repeat", "none", "full")

# Minimum training rows per store, excluding the initial days that are only used as model inputs.
MIN_TRAINING_ROWS = 18


@dataclass(frozen=True)
class TreeSettings:
    """Gradient-boosted tree hyperparameters. Every fit uses ``max_trees``; only learning rate and depth are tuned."""

    max_trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 5
    max_bins: int = 64
    min_leaf_rows: int = 20
    row_share: float = 0.9
    input_share: float = 0.8
    rate_grid: tuple[float, ...] = (0.03, 0.08)
    depth_grid: tuple[int, ...] = (4, 6)
    folds: int = 4


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the recurrent variant of the sequence model."""

    layers: int = 2
    units: int = 32
    head_units: int = 16
    dropout: float = 0.15
    max_epochs: int = 40
    patience: int = 6
    batch_size: int = 32
    learning_rate: float = 1e-3


@dataclass(frozen=True)
class Settings:
    """Configuration for a training run.

    ``sequence_form`` selects the sequence model: 'ridge' regression or a 'recurrent' network.
    ``band_mode`` selects the test residuals used for the tree and sequence models' prediction intervals: 'one_step',
    or 'recursive' to account for error accumulation.
    ``band_probabilities`` lists the quantile levels to forecast in addition to the 80% and 95% intervals.
    """

    split_ratio: float = 0.8
    validation_share: float = 0.15
    horizons: tuple[int, ...] = (30, 90, 180)
    lags: tuple[int, ...] = (1, 2, 7, 14, 30)
    rolling_widths: tuple[int, ...] = (7, 30)
    lookback: int = 30
    sequence_form: str = "ridge"
    ridge_penalties: tuple[float, ...] = (0.005, 0.03, 0.2, 1.0, 6.0)
    band_mode: str = "one_step"
    band_probabilities: tuple[float, ...] = (0.025, 0.10, 0.90, 0.975)
    min_days: int = 60
    seed: int = 42
    trees: TreeSettings = TreeSettings()
    network: NetworkSettings = NetworkSettings()

    def __post_init__(self) -> None:
        for name in ("split_ratio", "validation_share"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must lie strictly between 0 and 1, got {getattr(self, name)}"
                )
        for name, choices in (("sequence_form", SEQUENCE_FORMS), ("band_mode", MODES)):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, got {getattr(self, name)!r}"
                )
        if not self.band_probabilities or not all(
            0 < probability < 1 for probability in self.band_probabilities
        ):
            raise ValueError(
                f"band_probabilities must lie strictly between 0 and 1, got {self.band_probabilities}"
            )
        if min(self.ridge_penalties, default=0) <= 0:
            raise ValueError(
                f"ridge_penalties must be positive, got {self.ridge_penalties}"
            )
        for name in ("horizons", "lags", "rolling_widths"):
            days = getattr(self, name)
            if not days or min(days) < 1 or len(set(days)) < len(days):
                raise ValueError(
                    f"{name} must be distinct positive numbers of days, got {days}"
                )

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from JSON-decoded ``dataclasses.asdict`` output, using defaults for missing keys."""

        def lists_to_tuples(entries: Mapping[str, Any]) -> dict[str, Any]:
            return {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in entries.items()
            }

        nested = {"trees": TreeSettings, "network": NetworkSettings}
        return cls(
            **lists_to_tuples(values)
            | {
                key: factory(**lists_to_tuples(values.get(key, {})))
                for key, factory in nested.items()
            }
        )

    @property
    def model_layout(self) -> tuple:
        """Settings that determine the layout of a fitted model's features and weights."""
        architecture = self.network.layers, self.network.units, self.network.head_units
        return (
            self.lags,
            self.rolling_widths,
            self.lookback,
            self.sequence_form,
            architecture,
        )

    @property
    def warm_up(self) -> int:
        """Days of history needed to populate all lag and rolling-window features."""
        return max(*self.lags, *self.rolling_widths)

    @property
    def lead_in(self) -> int:
        """Maximum lookback across all models, in days."""
        return max(self.warm_up, self.lookback)

    @property
    def required_days(self) -> int:
        """Days of history a store needs for training: ``min_days``, or more if the train split would be too small."""
        min_cv_days = self.lead_in + max(MIN_TRAINING_ROWS, self.trees.folds + 1)
        min_sequence_days = math.ceil((self.lookback + 2) / (1 - self.validation_share))
        return max(
            self.min_days,
            math.ceil(max(min_cv_days, min_sequence_days) / self.split_ratio),
        )


DEFAULTS = Settings()
