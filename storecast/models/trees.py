"""Gradient-boosted tree model family.

A fit produces one *ensemble* per pool of series, stored as a table row with its features, hyperparameters and nodes.
Each series' row references its ensemble, so retraining some stores leaves the other stores' forecasts unchanged. An
ensemble's ``model_id`` has the form ``<fit_id>-<pool>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storecast.config import Settings
from storecast.models import boosting, tree_arrays
from storecast.models.family import History
from storecast.models.rollout import (
    AutoregressiveFamily,
    history_values,
    path_schema,
    rollout_batch,
)
from storecast.operators.features import KNOWN_FEATURES, tree_feature_names
from storecast.operators.series import series_keys, union_all
from storecast.runtime import run_concurrently, materialize, temporary_tables
from storecast.sources.workspace import Workspace

TOP_FEATURES = 20

# Broadcast ensembles up to this total node count (about 40 MB). Above it, cogroup them with their series in a shuffle.
MAX_BROADCAST_NODES = 1_000_000

ENSEMBLE_TABLE = "models/gbt_ensembles"

# A training function: ``TreeModels.fit``, ``TreeModels.tuned``, or the ``refit`` method of saved models.
TreeFit = Callable[[History], "TreeModels"]

# Maps lookup arrays and an input batch to an output batch. The input's ``ensemble`` column indexes into the arrays.
_BatchTransform = Callable[[dict[str, np.ndarray], pa.RecordBatch], pa.RecordBatch]


def _model_id(fit_id: str, pool: Column) -> Column:
    return F.concat_ws("-", F.lit(fit_id), pool).alias("model_id")


def _build_ensemble_rows(
    boosted: boosting.BoostedTrees, settings: Settings, fit_id: str
) -> DataFrame:
    return boosted.pools.select(
        _model_id(fit_id, F.col("pool")),
        F.lit(tree_feature_names(settings)).alias("inputs"),
        F.lit(settings.trees.learning_rate).alias("learning_rate"),
        F.lit(settings.trees.max_depth).alias("max_depth"),
        "n_trees",
        "nodes",
    )


def _with_ensemble_index(df: DataFrame, model_ids: list[str]) -> DataFrame:
    """Filter to ``model_ids`` and add each row's zero-based index in that list as ``ensemble``."""
    position = F.array_position(
        F.lit(model_ids).cast("array<string>"), F.col("model_id")
    )
    return df.where(position > 0).withColumn("ensemble", position - 1)


def _lookup_arrays(ensembles: DataFrame, model_ids: list[str]) -> dict[str, np.ndarray]:
    """Collect the selected ensembles into flat lookup arrays, in ``model_ids`` order."""
    table = (
        _with_ensemble_index(ensembles, model_ids).select("ensemble", "nodes").toArrow()
    )
    return tree_arrays.flatten_ensembles(table.sort_by("ensemble")["nodes"])


def _rank_features(usage: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rank features by descending ``splits``, breaking ties by name."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("splits"), "feature"
    )
    importance = F.coalesce(
        F.try_divide(F.col("splits"), F.first("splits").over(rank_window)), F.lit(0.0)
    )
    ranked = usage.withColumns(
        {
            "relative_importance": importance,
            "importance_rank": F.row_number().over(rank_window),
        }
    )
    return ranked.withColumn("is_top", F.col("importance_rank") <= TOP_FEATURES)


@dataclass(frozen=True)
class TreeModels(AutoregressiveFamily):
    """Pooled gradient-boosted trees. ``trials`` holds the cross-validation results if hyperparameters were tuned.

    Newly fitted models also carry ``series_usage``, the split counts computed while training on ``fitted_on``.
    """

    name = "gbt"
    known_inputs = KNOWN_FEATURES

    ensembles: DataFrame
    trials: DataFrame | None = None
    fitted_on: History | None = None
    series_usage: DataFrame | None = None

    @classmethod
    def fit(cls, history: History) -> Self:
        return cls._pooled(history, boosting.series_levels(history), history.settings)

    @classmethod
    def tuned(cls, history: History) -> Self:
        """Tune learning rate and max depth by cross-validation on the training days, then fit with the best values."""
        return cls._pooled(
            history, boosting.series_levels(history), history.settings, tune=True
        )

    def refit(self, history: History) -> Self:
        """Retrain each series with its current learning rate and max depth. New series use the configured values."""
        defaults = history.settings.trees
        params = {
            "learning_rate": defaults.learning_rate,
            "max_depth": defaults.max_depth,
        }
        saved = self.table.join(self.ensembles, "model_id").select(
            *history.keys, *params
        )
        levels = materialize(
            boosting.series_levels(history)
            .join(saved, history.keys, "left")
            .fillna(params),
            "levels",
        )

        def fit_group(rate: float, depth: int) -> Self:
            group_levels = levels.where(
                (F.col("learning_rate") == rate) & (F.col("max_depth") == depth)
            ).drop(*params)
            return self._pooled(
                history,
                group_levels,
                boosting.with_hyperparameters(history.settings, rate, depth),
            )

        param_sets = levels.select(*params).distinct().collect() or [params.values()]
        fits = run_concurrently(
            levels.sparkSession,
            (partial(fit_group, *param_set) for param_set in param_sets),
        )
        tables = union_all(fit.table for fit in fits)
        ensembles = union_all(fit.ensembles for fit in fits)
        usage = union_all(fit.series_usage for fit in fits)
        return type(self)(
            tables, history.settings, ensembles, fitted_on=history, series_usage=usage
        )

    @classmethod
    def _pooled(
        cls, history: History, levels: DataFrame, settings: Settings, tune: bool = False
    ) -> Self:
        fit_id = uuid.uuid4().hex
        levels = materialize(levels, "levels")
        trials = None
        with temporary_tables(levels.sparkSession, "examples") as stage:
            examples = boosting.training_examples(
                history, levels, stage if tune else None
            )
            if tune:
                settings, trials = boosting.tune(examples, settings)
            boosted = boosting.boost(examples, settings)
        table = levels.select("*", _model_id(fit_id, examples.pool))
        return cls(
            table,
            settings,
            _build_ensemble_rows(boosted, settings, fit_id),
            trials,
            history,
            boosted.series_usage,
        )

    def save(self, workspace: Workspace) -> None:
        """Save the models, writing ensembles first so that a saved series never references a missing one."""
        # A restarted run fits a new ensemble under a new id, so this write must not be skipped as a duplicate.
        workspace.for_run(None).table(ENSEMBLE_TABLE).upsert(
            self.ensembles, ["model_id"]
        )
        if self.trials is not None:
            workspace.for_run(None).table("models/gbt_trials").replace(self.trials)
        super().save(workspace)

    @classmethod
    def _restore(
        cls, table: DataFrame, settings: Settings, workspace: Workspace
    ) -> Self:
        active_ids = table.select("model_id").distinct()
        return cls(
            table,
            settings,
            workspace.table(ENSEMBLE_TABLE)
            .read()
            .join(active_ids, "model_id", "left_semi"),
        )

    @classmethod
    def retire_ensembles(cls, workspace: Workspace, served_df: DataFrame) -> None:
        """Delete saved ensembles that neither a saved series nor ``served_df`` references."""
        storage = workspace.for_run(None).table(ENSEMBLE_TABLE)
        active_ids = (
            cls.storage(workspace)
            .read()
            .select("model_id")
            .union(served_df.select("model_id"))
            .distinct()
        )
        if not storage.read().join(active_ids, "model_id", "left_anti").isEmpty():
            storage.replace(storage.read().join(active_ids, "model_id", "left_semi"))

    @property
    def lead_in(self) -> int:
        return self.settings.warm_up

    def _walked(
        self, df: DataFrame, func: _BatchTransform, schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to batches of ``df``, using the ensemble referenced by each row's ``model_id``.

        Only ensembles referenced by ``table`` are loaded, and ``df`` is scanned once regardless of their number.
        """
        active = self.ensembles.join(
            F.broadcast(self.table.select("model_id").distinct()),
            "model_id",
            "left_semi",
        )
        sizes = dict(
            active.select(
                "model_id", F.expr("n_trees * shiftleft(2, max_depth)")
            ).collect()
        )
        if sum(sizes.values()) <= MAX_BROADCAST_NODES:
            model_ids = sorted(sizes)
            arrays_bc = df.sparkSession.sparkContext.broadcast(
                _lookup_arrays(self.ensembles, model_ids)
            )
            return _with_ensemble_index(df, model_ids).mapInArrow(
                lambda batches: map(partial(func, arrays_bc.value), batches), schema
            )

        def transform_pool(pool_rows: pa.Table, ensemble: pa.Table) -> pa.Table:
            if not (pool_rows.num_rows and ensemble.num_rows):
                return to_arrow_schema(schema).empty_table()
            arrays = tree_arrays.flatten_ensembles(ensemble["nodes"])
            return pa.Table.from_batches(
                [func(arrays, batch) for batch in pool_rows.to_batches()]
            )

        def group_by_ensemble(frame: DataFrame) -> GroupedData:
            return frame.repartition(len(sizes), "model_id").groupBy("model_id")

        indexed_df = df.withColumn("ensemble", F.lit(0))
        nodes_df = active.select("model_id", "nodes")
        return (
            group_by_ensemble(indexed_df)
            .cogroup(group_by_ensemble(nodes_df))
            .applyInArrow(transform_pool, schema)
        )

    def roll(self, runs: DataFrame) -> DataFrame:
        runs = runs.join(self.table, series_keys(runs))
        settings = self.settings
        schema = path_schema(runs)

        def forecast_batch(
            arrays: dict[str, np.ndarray], batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            ensembles = batch["ensemble"].to_numpy()
            levels = batch["level"].to_numpy()

            def predict(
                run_idx: np.ndarray, sales: np.ndarray, known: np.ndarray
            ) -> np.ndarray:
                inputs = np.column_stack(
                    [
                        known[:, -1],
                        history_values(sales - levels[run_idx, None], settings),
                    ]
                )
                return levels[run_idx] + tree_arrays.predict(
                    arrays, ensembles[run_idx], inputs
                )

            return rollout_batch(
                batch,
                schema,
                predict,
                len(KNOWN_FEATURES),
                settings.warm_up,
                known_days=1,
            )

        return self._walked(runs, forecast_batch, schema)

    def _usage(self) -> DataFrame:
        """Return the split count and total gain (squared-error reduction) per ensemble and feature."""
        usage = (
            self.ensembles.select("model_id", F.inline("nodes"))
            .groupBy("model_id", F.col("feature").alias("position"))
            .agg(F.count("*").alias("splits"), F.sum("gain").alias("gain"))
        )
        inputs = self.ensembles.select(
            "model_id", F.posexplode("inputs").alias("position", "feature")
        )
        return (
            inputs.join(usage, ["model_id", "position"], "left")
            .fillna({"splits": 0, "gain": 0.0})
            .drop("position")
        )

    def importance(self) -> DataFrame:
        """Rank each fit's features by split count across its ensembles, and report their total gain."""
        by_fit = self._usage().groupBy(
            F.substring_index("model_id", "-", 1).alias("model_id"), "feature"
        )
        return _rank_features(
            by_fit.agg(F.sum("splits").alias("splits"), F.sum("gain").alias("gain")),
            ["model_id"],
        )

    def _splits_passed(self, history: History) -> DataFrame:
        """Count each series' training rows (``n_train``) and the splits they reach per feature (``passed``)."""
        if history is self.fitted_on:
            return self.series_usage.join(self.table, history.keys)
        keys = history.keys
        feature_names = tree_feature_names(self.settings)
        n_features = len(feature_names)
        passthrough_cols = [*keys, "model_id", "n_train"]

        def count_reached_splits(
            arrays: dict[str, np.ndarray], batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            matrices = (
                flat.values.to_numpy().reshape(-1, n_features) for flat in batch["rows"]
            )
            counts = list(
                map(
                    partial(tree_arrays.splits_passed, arrays),
                    batch["ensemble"].to_pylist(),
                    matrices,
                )
            )
            return batch.select(passthrough_cols).append_column(
                "passed", pa.array(counts, pa.list_(pa.int64()))
            )

        series = (
            boosting.centred_matrix(history.days.where("is_train"), self.table, history)
            .groupBy(*keys, "model_id")
            .agg(
                F.count("*").alias("n_train"),
                F.flatten(F.collect_list(F.array(*feature_names))).alias("rows"),
            )
        )
        schema = series.select(
            *passthrough_cols, F.lit(None).cast("array<bigint>").alias("passed")
        ).schema
        return self._walked(series, count_reached_splits, schema)

    def series_importance(self, history: History) -> DataFrame:
        """Rank each series' features by the number of ``splits`` that its ``n_train`` training rows reach.

        ``model_splits`` is the feature's total split count in the series' ensemble.
        """
        keys = history.keys
        feature_names = tree_feature_names(self.settings)
        feature_splits = F.explode_outer(
            F.map_from_arrays(F.lit(feature_names), "passed")
        ).alias("feature", "splits")
        usage = self._splits_passed(history).select(
            *keys, "model_id", "n_train", feature_splits
        )
        model_usage = self._usage().select(
            "model_id", "feature", F.col("splits").alias("model_splits")
        )
        joined = usage.join(model_usage, ["model_id", "feature"])
        return _rank_features(
            joined.select(*keys, "feature", "n_train", "model_splits", "splits"), keys
        )
