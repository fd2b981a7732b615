"""Train boosted regression trees on pools of series, and tune them with time-series cross-validation.

Series are hash-partitioned into pools of bounded size, and each pool's trees are fitted in one task. A fit is thus a
single job that scales linearly with the row count, whereas one global ensemble would need a job per level of every tree.

Sales, lags and rolling means are centred on each series' ``level``, the mean log sales of its training days, so one
ensemble can model stores of every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from storecast.config import Settings
from storecast.models import tree_arrays
from storecast.models.family import History
from storecast.operators.features import tree_feature_names
from storecast.operators.splits import fold_bounds, training_matrix
from storecast.runtime import Stage, run_concurrently, materialize

# Approximate maximum training rows per pool (about 25 MB). The number of pools grows with the row count.
ROWS_PER_POOL = 100_000

# Data for one fit: the first ``n_train`` rows are for training, the rest for validation. ``codes`` has binned features.
# ``owners`` maps each row to its series' index in the pool's ``members``; it is null for fold matrices.
_MATRIX = pa.struct(
    {
        "n_train": pa.int64(),
        "labels": pa.binary(),
        "codes": pa.binary(),
        "thresholds": pa.list_(pa.list_(pa.float64())),
        "owners": pa.binary(),
    }
)

_FITTED_SCHEMA = pa.schema(
    {
        "pool": pa.int32(),
        "n_trees": pa.int64(),
        "nodes": pa.list_(tree_arrays.NODE_TYPE),
        "n_train": pa.int64(),
        "n_validation": pa.int64(),
        "absolute_error": pa.float64(),
        "usage": pa.list_(
            pa.struct({"n_train": pa.int64(), "passed": pa.list_(pa.int64())})
        ),
    }
)

_TRIAL_SCHEMA = pa.schema(
    {
        "learning_rate": pa.float64(),
        "max_depth": pa.int32(),
        "fold": pa.int32(),
        "n_train": pa.int64(),
        "n_validation": pa.int64(),
        "fold_mae": pa.float64(),
        "mean_mae": pa.float64(),
        "is_best": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TrainingExamples:
    """``n_rows`` training rows, ``packed`` into one row per pool. ``pool`` derives the pool ID from a series' key.

    A pool's ``matrix`` holds the data to fit. Materialised examples also have one matrix per fold.
    """

    packed: DataFrame
    pool: Column
    n_rows: int

    def fold(self, fold: int) -> TrainingExamples:
        """Select the training and validation rows of one fold."""
        return replace(
            self, packed=self.packed.withColumn("matrix", F.col(f"fold_{fold}"))
        )


@dataclass(frozen=True)
class BoostedTrees:
    """The tree ensembles of all ``pools``, with an MLlib-style model interface."""

    pools: DataFrame
    pool: Column

    @property
    def getNumTrees(self) -> int:
        """The minimum number of trees across pools."""
        return self.pools.agg(F.min("n_trees")).first()[0]

    @property
    def toDebugString(self) -> str:
        """A description with one line per node, for inspecting small models."""
        nodes = self.pools.select("pool", F.inline("nodes")).orderBy(
            "pool", "tree", "node"
        )
        split = F.format_string(
            "If (feature %d <= %s) node %d, else node %d",
            "feature",
            "threshold",
            "left",
            "right",
        )
        action = F.when(F.col("feature") >= 0, split).otherwise(
            F.format_string("Predict: %s", "value")
        )
        lines = nodes.select(
            F.format_string(
                "Pool %d, tree %d, node %d: %s", "pool", "tree", "node", action
            )
        )
        return "\n".join(line for (line,) in lines.toLocalIterator())

    @property
    def series_usage(self) -> DataFrame:
        """Each series' training row count (``n_train``) and the splits those rows traverse per feature (``passed``)."""
        return self.pools.select(F.inline(F.arrays_zip("members", "usage"))).select(
            "members.*", "usage.*"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` for each row's ``features`` vector; null if its series' pool had no training rows."""

        def predict_pool(rows: pa.Table, model: pa.Table) -> pa.Table:
            predictions = pa.nulls(rows.num_rows, pa.float64())
            if rows.num_rows and model.num_rows:
                arrays = tree_arrays.flatten_ensembles(model["nodes"])
                batches = np.array_split(
                    np.stack(rows["_inputs"].to_numpy()),
                    math.ceil(rows.num_rows / 1000),
                )
                predictions = pa.chunked_array(
                    [
                        tree_arrays.predict(arrays, np.zeros(len(b), int), b)
                        for b in batches
                    ]
                )
            return rows.drop_columns(["_pool", "_inputs"]).append_column(
                "prediction", predictions
            )

        inputs = df.withColumns(
            {"_pool": self.pool, "_inputs": vector_to_array("features")}
        ).drop("features")
        schema = (
            df.drop("features")
            .withColumn("prediction", F.lit(None).cast("double"))
            .schema
        )
        return (
            inputs.groupBy("_pool")
            .cogroup(self.pools.groupBy("pool"))
            .applyInArrow(predict_pool, schema)
        )


def series_levels(history: History) -> DataFrame:
    """Compute each ready series' ``level``, the mean log sales of its training days."""
    return (
        history.days.where("is_train")
        .groupBy(*history.keys)
        .agg(F.avg("log_sales").alias("level"))
    )


def centred_matrix(days: DataFrame, levels: DataFrame, history: History) -> DataFrame:
    """Build the tree training matrix for the series in ``levels``, with centred log sales as ``label``."""
    centred = days.join(levels, history.keys).withColumn(
        "log_sales", F.expr("log_sales - level")
    )
    return training_matrix(centred, history.stores, history.settings).withColumn(
        "label", F.col("log_sales")
    )


def training_examples(
    history: History, levels: DataFrame, stage: Stage | None = None
) -> TrainingExamples:
    """Pack the training rows of the series in ``levels`` in one shuffle. Pass ``stage`` to materialise them for reuse.

    Rows within a pool are sorted by fold, so each fold trains on a prefix, and then by series and day, so a fit
    doesn't depend on shuffle order. Features are binned here once and reused by all trials.
    """
    keys = history.keys
    settings = history.settings
    days = history.days.where("is_train")
    n_rows = (
        days.where(F.col("day_index") >= settings.warm_up).join(levels, keys).count()
    )
    n_pools = max(1, math.ceil(n_rows / ROWS_PER_POOL))
    n_folds = settings.trees.folds
    pool_id = F.pmod(F.xxhash64(*keys), F.lit(n_pools)).cast("int")
    folds_begun = sum(
        (F.col("day_index") >= fold_bounds(fold, settings)[0]).cast("int")
        for fold in range(n_folds)
    )
    sort_columns = ["folds_begun", *keys, "day_index"]
    value_columns = ["label", *tree_feature_names(settings)]
    fold_columns = [f"fold_{fold}" for fold in range(n_folds if stage else 0)]
    members_type = pa.list_(
        pa.struct(to_arrow_schema(levels.select(*keys).schema.toNullable()))
    )
    schema = pa.schema(
        {
            "pool": pa.int32(),
            "members": members_type,
            **dict.fromkeys(["matrix", *fold_columns], _MATRIX),
        }
    )

    def pack_pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in sort_columns])
        values = np.array([rows[name].to_numpy() for name in value_columns], float)
        fold_ends = np.bincount(
            rows["folds_begun"].to_numpy(), minlength=n_folds + 1
        ).cumsum()

        def build_matrix(n_train: int, end: int) -> dict:
            codes, thresholds = tree_arrays.bin_features(
                values[1:, :end], n_train, settings.trees.max_bins
            )
            labels = values[0, :end].tobytes()
            return {
                "n_train": n_train,
                "labels": labels,
                "codes": codes.tobytes(),
                "thresholds": thresholds,
            }

        series_indices = (
            rows.select(keys).to_pandas().groupby(keys).ngroup().to_numpy(np.int32)
        )
        members = (
            rows.select(keys)
            .take(np.unique(series_indices, return_index=True)[1])
            .to_pylist()
        )
        full_matrix = build_matrix(fold_ends[-1], fold_ends[-1]) | {
            "owners": series_indices.tobytes()
        }
        record = {
            "pool": rows["pool"][0].as_py(),
            "members": members,
            "matrix": full_matrix,
        }
        record |= {
            name: build_matrix(*fold_ends[fold : fold + 2])
            for fold, name in enumerate(fold_columns)
        }
        return pa.Table.from_pylist([record], schema)

    packed = (
        centred_matrix(days, levels, history)
        .withColumns({"pool": pool_id, "folds_begun": folds_begun})
        .select("pool", *sort_columns, *value_columns)
        .repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, from_arrow_schema(schema))
    )
    return TrainingExamples(stage(packed) if stage else packed, pool_id, n_rows)


def boost(examples: TrainingExamples, settings: Settings) -> BoostedTrees:
    """Fit one boosted ensemble per pool on that pool's examples.

    For a fold, only the tree count and validation metrics are kept. Empty input produces one pool with no trees.
    """
    schema = _FITTED_SCHEMA.append(
        to_arrow_schema(examples.packed.schema).field("members")
    )

    def fit_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in (pool for batch in batches for pool in batch.to_pylist()):
            params = settings.trees
            n_train = pool["n_train"]
            labels = np.frombuffer(pool["labels"])
            codes = np.frombuffer(
                pool["codes"], np.min_scalar_type(params.max_bins)
            ).reshape(-1, len(labels))
            nodes, predictions = tree_arrays.fit_ensemble(
                codes, labels[:n_train], params, settings.seed, pool["thresholds"]
            )
            errors = np.abs(labels - predictions)[n_train:]
            model = {
                "n_trees": len({node[0] for node in nodes}),
                "nodes": None if len(errors) else nodes,
            }
            scores = {"n_validation": len(errors), "absolute_error": errors.sum()}
            if pool["owners"]:
                series_indices = np.frombuffer(pool["owners"], np.int32)
                split_counts = tree_arrays.count_splits_by_series(
                    nodes, codes, pool["thresholds"], series_indices
                )
                model["usage"] = list(
                    zip(
                        np.bincount(series_indices).tolist(),
                        split_counts.tolist(),
                        strict=True,
                    )
                )
            yield pa.RecordBatch.from_pylist([pool | model | scores], schema)

    if examples.n_rows == 0:
        empty_pool = pa.Table.from_pylist(
            [{"pool": 0, "n_trees": 0, "nodes": []}], schema
        )
        return BoostedTrees(
            examples.packed.sparkSession.createDataFrame(empty_pool), examples.pool
        )
    pools = examples.packed.select("pool", "members", "matrix.*").mapInArrow(
        fit_pools, from_arrow_schema(schema)
    )
    return BoostedTrees(materialize(pools, "trees"), examples.pool)


def with_hyperparameters(
    settings: Settings, learning_rate: float, max_depth: int
) -> Settings:
    """Return a copy of the settings with the given learning rate and maximum tree depth."""
    return replace(
        settings,
        trees=replace(settings.trees, learning_rate=learning_rate, max_depth=max_depth),
    )


def _score_fold(examples: TrainingExamples, settings: Settings, fold: int) -> dict:
    pools = boost(examples.fold(fold), settings).pools
    n_train, n_validation, total_error = pools.agg(
        *map(F.sum, ("n_train", "n_validation", "absolute_error"))
    ).first()
    return {
        "fold": fold,
        "n_train": n_train,
        "n_validation": n_validation,
        "fold_mae": total_error / n_validation,
    }


def tune(examples: TrainingExamples, settings: Settings) -> tuple[Settings, DataFrame]:
    """Grid-search learning rate and depth; return the settings with the lowest mean fold MAE and one row per trial.

    Ties go to the lower rate, then the lower depth; a single-point grid skips the search. MLlib's cross-validator
    is unsuitable here because it would leak future data by training on days after the validation period.
    """
    spark = examples.packed.sparkSession
    folds = range(settings.trees.folds)
    grid = sorted(product(settings.trees.rate_grid, settings.trees.depth_grid))
    if len(grid) == 1 or examples.n_rows == 0:
        return with_hyperparameters(settings, *grid[0]), spark.createDataFrame(
            _TRIAL_SCHEMA.empty_table()
        )
    jobs = [
        partial(_score_fold, examples, with_hyperparameters(settings, *params), fold)
        for params, fold in product(grid, folds)
    ]
    results = iter(run_concurrently(spark, jobs))
    scores = {params: [next(results) for _ in folds] for params in grid}
    mean_maes = {
        params: fmean(score["fold_mae"] for score in scores[params]) for params in grid
    }
    best = min(grid, key=mean_maes.get)
    trials = [
        {
            "learning_rate": params[0],
            "max_depth": params[1],
            **score,
            "mean_mae": mean_maes[params],
            "is_best": params == best,
        }
        for params in grid
        for score in scores[params]
    ]
    return with_hyperparameters(settings, *best), spark.createDataFrame(
        pa.Table.from_pylist(trials, _TRIAL_SCHEMA)
    )
