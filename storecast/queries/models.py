"""Queries that fit, save, backtest and explain individual model families."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, Settings
from storecast.functions.measures import FORECAST_COLUMNS, to_sales
from storecast.models.family import History, ModelFamily
from storecast.models.sarima import ORDERS, SarimaModels
from storecast.models.sequence import SequenceModels
from storecast.models.suite import ModelSuite, predict_holdout
from storecast.models.trees import TreeModels
from storecast.operators import evaluation, forecasts
from storecast.operators.future import build_forecast_specs
from storecast.operators.panel import with_log_target
from storecast.operators.series import union_all
from storecast.plans import training, updating
from storecast.queries.chain import RetailChain
from storecast.runtime import materialize
from storecast.sources.forecast_files import publish_forecasts
from storecast.sources.workspace import Workspace

MONTH_DAYS = 30


def _fit_and_save(family: type[ModelFamily], history: History) -> ModelFamily:
    models = family.fit(history)
    models.save(Workspace.scratch(history.panel.sparkSession, family.name))
    return models


def _backtest(
    family: type[ModelFamily], chain: RetailChain, settings: Settings = DEFAULTS
) -> tuple[ModelFamily, DataFrame]:
    with chain.history(settings) as history:
        models = _fit_and_save(family, history)
        return models, materialize(predict_holdout(history, models), "predictions")


def _pivot_predictions_by_mode(predictions: DataFrame) -> DataFrame:
    mode_by_column = {"pred_log": "recursive", "one_step_log": "one_step"}
    return (
        predictions.groupBy("store_id", "sale_date", "step", "actual_log")
        .agg(
            *(
                F.max(F.when(F.col("mode") == mode, F.col("pred_log"))).alias(name)
                for name, mode in mode_by_column.items()
            )
        )
        .withColumn("predicted_sales", to_sales(F.col("pred_log")))
    )


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SARIMA orders, coefficients and error variance for each training-ready store."""
    with RetailChain(spark, data_dir).history() as history:
        models = _fit_and_save(SarimaModels, history)
    return models.table.select(
        "store_id", "n_obs", "base_mse", *ORDERS, "coefficients", "sigma2"
    )


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's full test period with SARIMA, including the model's widening prediction intervals."""
    with RetailChain(spark, data_dir).history() as history:
        paths_df = (
            SarimaModels.fit(history).backtest(history).filter("mode = 'recursive'")
        )
        forecast_df = forecasts.with_prediction_intervals(
            evaluation.align_predictions(paths_df, history.days)
        )
        mean_log = F.col("pred_log").alias("mean_log")
        return materialize(
            forecast_df.select(
                "store_id",
                "sale_date",
                "step",
                "actual_log",
                mean_log,
                "se",
                *FORECAST_COLUMNS,
            ),
            "rows",
        )


def sarima_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days after updating saved models with the test period and the next extract, without refitting."""
    chain = RetailChain(spark, data_dir)
    workspace = Workspace.scratch(spark, "sarima-update")
    with chain.history() as history:
        SarimaModels.fit(history).save(workspace)
        updating.advance_sarima(history.days, workspace)
    models = updating.advance_sarima(
        with_log_target(chain.reports("store_day_updates")), workspace
    )
    return forecasts.explode_paths(models.project(MONTH_DAYS)).select(
        "store_id",
        "step",
        "n_appended",
        "forecast_date",
        "last_log",
        F.col("pred_log").alias("mean_log"),
        "se",
    )


def gbt_one_step(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one-step-ahead gradient-boosted tree (GBT) predictions for each test day from observed history."""
    _, predictions = _backtest(TreeModels, RetailChain(spark, data_dir), settings)
    one_step_df = predictions.filter("mode = 'one_step'")
    return one_step_df.select(
        "store_id", "sale_date", "actual_log", "pred_log", "predicted_sales"
    )


def gbt_recursive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recursive GBT forecasts for each store's full test period, feeding predictions back as inputs."""
    _, predictions = _backtest(TreeModels, RetailChain(spark, data_dir), settings)
    return _pivot_predictions_by_mode(predictions)


def gbt_tune(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cross-validation error per learning rate, depth and fold. Refit and save the best model."""
    with RetailChain(spark, data_dir).history(settings) as history:
        models = TreeModels.tuned(history)
    models.save(Workspace.scratch(spark, "tuning"))
    return models.trials


def gbt_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank GBT features by split count, write the ranking as CSV and read it back."""
    with RetailChain(spark, data_dir).history(settings) as history:
        importance_df = training.write_importance(
            TreeModels.fit(history), Workspace.scratch(spark, "importance")
        )
    return importance_df.select(
        "feature", "splits", "relative_importance", "importance_rank", "is_top"
    )


def store_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the GBT feature ranking saved during training, based on the splits each store's training rows traverse."""
    importance_df = (
        RetailChain(spark, data_dir)
        .trained(settings)
        .table("store_feature_importance")
        .read()
    )
    return importance_df.drop("is_top")


def promo_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each store's sales uplift from daily promotions over the next 30 days, using GBT forecasts."""
    with RetailChain(spark, data_dir).history(settings) as history:
        return materialize(
            training.estimate_promo_impact(history, TreeModels.fit(history)),
            "promo-impact",
        )


def sequence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error of each store's sequence model and of a training-mean baseline."""
    with RetailChain(spark, data_dir).history() as history:
        models = _fit_and_save(SequenceModels, history)
    return models.table.select(
        "store_id", "n_fit", "n_validation", "zero_mse", "validation_mse"
    )


def sequence_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence model's one-step-ahead prediction for each test day from its observed lookback window."""
    models, predictions = _backtest(SequenceModels, RetailChain(spark, data_dir))
    one_step_df = models.with_scaled_predictions(
        predictions.filter("mode = 'one_step'")
    )
    return one_step_df.select(
        "store_id",
        "sale_date",
        "actual_log",
        "pred_scaled",
        "pred_log",
        "predicted_sales",
    )


def sequence_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's full test period with the sequence model, feeding predictions back into its window."""
    _, predictions = _backtest(SequenceModels, RetailChain(spark, data_dir))
    return _pivot_predictions_by_mode(predictions)


def recurrent_network_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return training metrics for each store's recurrent network: epochs run, best epoch and its validation error."""
    with RetailChain(spark, data_dir).history(
        replace(settings, sequence_form="recurrent")
    ) as history:
        models = _fit_and_save(SequenceModels, history)
    metric_columns = ("n_epochs", "best_epoch", "zero_mse", "validation_mse")
    return models.table.select(
        "store_id",
        "n_fit",
        "n_validation",
        F.size("weights").alias("n_weights"),
        *metric_columns,
    )


def recurrent_network_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each store's saved recurrent network in both modes and add its forecast with intervals as 'future'."""
    workspace = Workspace.scratch(spark, "networks")
    with RetailChain(spark, data_dir).history(
        replace(settings, sequence_form="recurrent")
    ) as history:
        SequenceModels.fit(history).save(workspace)
        models = SequenceModels.load(workspace)
        backtest_result = training.backtest(history, [models], workspace)
        paths_df = models.forecast(
            history, build_forecast_specs(history.origins, max(settings.horizons))
        )
        paths_df = forecasts.with_model_cards(
            paths_df.withColumn("model", F.lit(models.name)), backtest_result.cards
        )
        paths_df = materialize(paths_df, "paths")
    publish_forecasts(
        forecasts.explode_with_intervals(
            forecasts.expand_horizons(paths_df, settings.horizons)
        ),
        workspace,
    )
    future_df = forecasts.explode_with_intervals(paths_df).withColumns(
        {"mode": F.lit("future"), "sale_date": F.col("forecast_date")}
    )
    combined_df = union_all([backtest_result.predictions, future_df])
    return combined_df.select(
        "store_id",
        "mode",
        "sale_date",
        "step",
        "actual_log",
        "pred_log",
        *FORECAST_COLUMNS,
    )


def model_round_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return 30-day log-scale forecasts from the same models before and after a save/load round trip."""
    workspace = Workspace.scratch(spark, "reload")
    join_keys = ["store_id", "model", "step", "forecast_date"]
    with RetailChain(spark, data_dir).history(settings) as history:
        specs_df = build_forecast_specs(history.origins, MONTH_DAYS)
        original_paths_df = ModelSuite.fit(history, workspace=workspace).forecast(
            history, specs_df
        )
        reloaded_paths_df = ModelSuite.load(workspace).forecast(history, specs_df)
        original_df = forecasts.explode_paths(original_paths_df).select(
            *join_keys, "pred_log"
        )
        reloaded_df = forecasts.explode_paths(reloaded_paths_df).select(
            *join_keys, F.col("pred_log").alias("reloaded_log")
        )
        return materialize(original_df.join(reloaded_df, join_keys), "reloaded")
