"""Training jobs: fit and backtest all model families, select the best per series and forecast with intervals.

The same holdout is used for model selection, interval calibration and reporting, so the best model's scores are
somewhat optimistic.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, MODELS, Settings
from storecast.functions.arrays import collect_ordered_list
from storecast.functions.measures import FORECAST_COLUMNS
from storecast.models.family import History, ModelFamily, cached_history
from storecast.models.forecasters import Forecasters
from storecast.models.suite import ModelSuite, predict_holdout
from storecast.models.trees import TreeFit, TreeModels
from storecast.operators import evaluation, forecasts
from storecast.operators.cleaning import (
    clean_metadata,
    clean_reports,
    repartition_by_series,
)
from storecast.operators.future import build_forecast_specs
from storecast.operators.insights import compute_store_insights
from storecast.operators.panel import build_daily_panel, assess_store_readiness
from storecast.operators.series import select_stores, series_keys
from storecast.operators.summaries import build_summaries
from storecast.operators.uploads import default_attributes
from storecast.plans.catalog import write_summaries
from storecast.plans.diagnostics import write_diagnostics
from storecast.plans.preparation import quarantine_invalid_reports
from storecast.runtime import run_concurrently, materialize, temporary_tables
from storecast.sources.csv_dataset import open_dataset
from storecast.sources.forecast_files import publish_forecasts
from storecast.sources.workspace import Workspace


@dataclass(frozen=True)
class BacktestResult:
    """Persisted test set predictions and their scorecard."""

    predictions: DataFrame
    scores: DataFrame
    settings: Settings

    @property
    def cards(self) -> DataFrame:
        """The model cards, which identify each series' best model."""
        return evaluation.build_model_cards(
            self.scores, MODELS, band_mode=self.settings.band_mode
        )


@dataclass(frozen=True)
class TrainingResult:
    """Persisted outputs of a training run, limited to the series it trained."""

    models: ModelSuite
    forecasters: Forecasters
    backtest: BacktestResult
    insights: DataFrame
    segments: DataFrame
    impact: DataFrame


def backtest(
    history: History, models: Iterable[ModelFamily], workspace: Workspace
) -> BacktestResult:
    """Evaluate the models on the test set and upsert the results into the ``predictions`` and ``metrics`` tables."""
    predictions = workspace.upsert_series(
        {"predictions": predict_holdout(history, *models)}
    )["predictions"]
    scores = workspace.upsert_series(
        {"metrics": evaluation.build_scorecard(predictions, history.settings)}
    )["metrics"]
    return BacktestResult(predictions, scores, history.settings)


def estimate_promo_impact(history: History, trees: TreeModels) -> DataFrame:
    """Estimate each series' sales uplift from promoting on every forecast day versus never promoting."""
    specs = build_forecast_specs(
        history.origins, forecasts.SCENARIO_DAYS, ("none", "full")
    )
    return forecasts.compute_promo_impact(trees.forecast(history, specs))


def write_importance(trees: TreeModels, workspace: Workspace) -> DataFrame:
    """Overwrite the ``feature_importance`` CSV table with each ensemble's feature ranking and return it."""
    importance = trees.importance().sortWithinPartitions("model_id", "importance_rank")
    return workspace.table("feature_importance", "csv").replace(importance).read()


def write_series_importance(
    history: History, trees: TreeModels, workspace: Workspace
) -> DataFrame:
    """Upsert per-series feature rankings into the ``store_feature_importance`` CSV table; return the rows written."""
    table_name = "store_feature_importance"
    return workspace.upsert_series(
        {table_name: trees.series_importance(history)}, "csv"
    )[table_name]


def train(
    history: History, workspace: Workspace, fit_trees: TreeFit = TreeModels.tuned
) -> TrainingResult:
    """Fit, save and backtest all model families for the ready series, replacing their previous models.

    The previous models serve forecasts until the new forecasters are saved in a single write. The summaries are
    written afterwards and mark a series as trained.
    """
    spark, keys = workspace.spark, history.keys
    models = ModelSuite.fit(history, fit_trees, workspace)
    analytics = {
        "insights": compute_store_insights(history.days),
        "promo_impact": estimate_promo_impact(history, models.gbt),
    }
    backtest_result, importance, analytics, _ = run_concurrently(
        spark,
        [
            lambda: backtest(history, models, workspace),
            lambda: write_series_importance(history, models.gbt, workspace),
            lambda: workspace.upsert_series(analytics),
            lambda: write_importance(TreeModels.load(workspace), workspace),
        ],
    )
    forecasters = Forecasters.assemble(history, models, backtest_result.cards).save(
        workspace
    )
    segments = evaluation.error_segments(backtest_result.predictions, TreeModels.name)
    top_features = F.map_from_entries(
        collect_ordered_list(F.struct("feature", "splits"), "importance_rank")
    )
    summaries = build_summaries(
        backtest_result.scores,
        backtest_result.cards,
        analytics["insights"],
        segments,
        analytics["promo_impact"],
        history.settings,
    ).join(
        importance.filter("is_top")
        .groupBy(*keys)
        .agg(top_features.alias("feature_importance")),
        keys,
    )
    run_concurrently(
        spark,
        [
            lambda: write_summaries(summaries, workspace),
            lambda: workspace.upsert_series(
                {"leaderboard": evaluation.build_leaderboard(backtest_result.cards)}
            ),
            lambda: TreeModels.retire_ensembles(
                workspace, Forecasters.saved_trees(workspace).table
            ),
        ],
    )
    return TrainingResult(
        models,
        forecasters,
        backtest_result,
        analytics["insights"],
        segments,
        analytics["promo_impact"],
    )


def forecast_with_best_models(
    forecasters: Forecasters, stores: DataFrame, horizon: int
) -> DataFrame:
    """Return daily forecasts with intervals from each series' best model, repeating its last week's promotions."""
    paths = materialize(
        forecasters.standing_paths(stores, horizon, best_only=True), "paths"
    )
    return forecasts.explode_with_intervals(forecasts.expand_horizons(paths, [horizon]))


def train_and_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stores: Collection[int] | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Run the batch pipeline from raw reports to published forecasts of every model, for the given stores or all.

    Horizons and the split ratio come from ``settings``. Returns the published daily rows, with each store's best
    model flagged ``is_best``. Outputs are overwritten per store, so the job is safe to rerun; reusing a ``run_id``
    resumes that run where it stopped.
    """
    workspace = Workspace(spark, output_dir, run_id)
    with temporary_tables(spark, "parsed") as persist_parsed:
        raw_reports, raw_metadata = (
            select_stores(table, stores)
            for table in open_dataset(spark, input_dir, persist_parsed)
        )
        panel = build_daily_panel(clean_reports(repartition_by_series(raw_reports)))
        with cached_history(panel, clean_metadata(raw_metadata), settings) as history:
            readiness = assess_store_readiness(history.panel, history.stores, settings)
            training_result, *_ = run_concurrently(
                spark,
                [
                    lambda: train(history, workspace),
                    lambda: quarantine_invalid_reports(raw_reports, workspace),
                    lambda: workspace.upsert_series({"readiness": readiness}),
                    lambda: write_diagnostics(history, workspace),
                ],
            )
    paths = materialize(
        training_result.forecasters.standing_paths(
            history.stores, max(settings.horizons)
        ),
        "paths",
    )
    forecast_df = forecasts.explode_with_intervals(
        forecasts.expand_horizons(paths, settings.horizons)
    )
    publish_forecasts(forecast_df, workspace)
    return forecast_df.select(
        "store_id",
        "model",
        "horizon",
        "step",
        "forecast_date",
        *FORECAST_COLUMNS,
        "is_best",
    )


def forecast_sales(
    daily_sales: DataFrame,
    stores: DataFrame | None = None,
    horizon: int = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the given sales and return only the forecast of each store's best model, with prediction intervals.

    ``daily_sales`` has one row per ``store_id`` and ``sale_date``, with ``sales``, ``promo``, ``state_holiday`` and
    ``school_holiday``, as returned by ``clean_reports``. ``stores`` matches the output of ``clean_metadata``; if
    omitted, all stores get default attributes. Stores with too little history get no forecast.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, got {horizon}")
    keys = series_keys(daily_sales)
    if stores is None:
        stores = daily_sales.select(*keys).distinct().withColumns(default_attributes())
    with cached_history(build_daily_panel(daily_sales), stores, settings) as history:
        models = ModelSuite.fit(history, TreeModels.tuned)
        workspace = Workspace.scratch(stores.sparkSession, "best")
        forecasters = Forecasters.assemble(
            history, models, backtest(history, models, workspace).cards
        ).save(workspace)
    forecast_df = forecast_with_best_models(forecasters, history.stores, horizon)
    return forecast_df.select(
        *keys,
        "step",
        "forecast_date",
        "model",
        F.col("rmse").alias("test_rmse"),
        *FORECAST_COLUMNS,
    )
