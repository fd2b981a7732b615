"""Backtests, forecasts and stock plans from benchmarks that need no training, as a baseline for trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, SCENARIOS
from storecast.functions.measures import FORECAST_COLUMNS, to_sales
from storecast.models.benchmarks import Benchmarks
from storecast.models.rollout import rollout_linear_model
from storecast.models.sarima import differencing_paths
from storecast.operators import evaluation, forecasts, future
from storecast.operators.panel import build_daily_panel
from storecast.operators.series import select_stores
from storecast.operators.updates import combine_reports
from storecast.plans import catalog
from storecast.queries.chain import RetailChain
from storecast.sources import forecast_files
from storecast.sources.workspace import Workspace

MONTH, QUARTER = 30, 90

# Manually chosen linear model weights, concentrated on the same weekday of the previous two weeks.
BASELINE_WEIGHTS = {
    "log_sales_lag_1": 0.1,
    "log_sales_lag_7": 0.5,
    "log_sales_lag_14": 0.3,
    "log_sales_roll_mean_30": 0.1,
    "log_sales_roll_std_7": -0.01,
    "promo": 0.02,
}


def _get_benchmark_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailChain(spark, data_dir).benchmarks().predictions()


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both benchmarks' test set predictions per store, with actual sales and log residuals."""
    value_columns = ("actual_sales", "pred_log", "predicted_sales", "residual")
    return _get_benchmark_predictions(spark, data_dir).select(
        "store_id", "model", "mode", "sale_date", "step", *value_columns
    )


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and MASE per store, benchmark and mode."""
    return evaluation.error_metrics(_get_benchmark_predictions(spark, data_dir))


def error_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the profile benchmark's errors by promotion, weekday and holiday."""
    return evaluation.error_segments(
        _get_benchmark_predictions(spark, data_dir), "profile"
    )


def error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide errors by lead time in weeks."""
    return evaluation.error_by_lead(_get_benchmark_predictions(spark, data_dir))


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log residual quantiles used for each store's 80% and 95% prediction intervals."""
    return evaluation.residual_quantiles(_get_benchmark_predictions(spark, data_dir))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate chain-wide residual quantiles to provide prediction intervals for stores with little history."""
    pooled = evaluation.compute_pooled_residual_quantiles(
        _get_benchmark_predictions(spark, data_dir)
    )
    return pooled.select("model", "mode", "probability", "n_residuals", "estimate")


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's best benchmark by recursive test RMSE, with its metrics."""
    return evaluation.build_leaderboard(
        RetailChain(spark, data_dir).benchmarks().cards()
    )


def banded_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both benchmarks' 30, 90 and 180-day forecasts, with prediction intervals from their test residuals."""
    forecast_df = RetailChain(spark, data_dir).benchmarks().forecasts(DEFAULTS.horizons)
    return forecast_df.select(
        "store_id", "model", "horizon", "step", "forecast_date", *FORECAST_COLUMNS
    )


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten forecast days of each store's best benchmark."""
    forecast_df = (
        RetailChain(spark, data_dir).benchmarks().forecasts([forecasts.PREVIEW_DAYS])
    )
    return forecasts.forecast_preview(forecast_df.filter("is_best"))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each store's last 120 days and its best benchmark's 30-day forecast into one timeline."""
    return forecasts.history_with_forecast(
        RetailChain(spark, data_dir).benchmarks().outlook(MONTH).filter("is_best")
    )


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day forecasts' interval coverage against actual sales from the next extract."""
    chain = RetailChain(spark, data_dir)
    return forecasts.band_coverage(
        chain.benchmarks().forecasts([MONTH]), chain.reports("store_day_updates")
    )


def stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly staffing and safety stock figures from each store's best 90-day forecast."""
    return forecasts.stock_plan(
        RetailChain(spark, data_dir).benchmarks().forecasts([QUARTER]).filter("is_best")
    )


def recursive_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 180 days recursively with the fixed-weight linear baseline, under each promotion scenario."""
    origins = future.get_forecast_origins(
        RetailChain(spark, data_dir).panel(), DEFAULTS.warm_up
    )
    paths = rollout_linear_model(
        future.build_forecast_specs(origins, max(DEFAULTS.horizons), SCENARIOS),
        BASELINE_WEIGHTS,
    )
    forecast_df = forecasts.explode_paths(paths).withColumn(
        "predicted_sales", to_sales(F.col("pred_log"))
    )
    return forecast_df.select(
        "store_id", "scenario", "step", "forecast_date", "pred_log", "predicted_sales"
    )


def differencing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days using only daily and weekly differencing, with Gaussian prediction intervals."""
    forecast_df = forecasts.explode_with_intervals(
        differencing_paths(RetailChain(spark, data_dir).panel(), MONTH)
    )
    return forecast_df.select(
        "store_id",
        "step",
        "forecast_date",
        F.col("pred_log").alias("mean_log"),
        "se",
        *FORECAST_COLUMNS,
    )


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stores' forecasts, republish the requested stores with the next extract, and summarize the CSVs."""
    chain = RetailChain(spark, data_dir)
    workspace = Workspace.scratch(spark, "publish")
    forecast_files.publish_forecasts(
        chain.benchmarks().forecasts(DEFAULTS.horizons), workspace.for_run("initial")
    )
    merged = combine_reports(chain.reports(), chain.reports("store_day_updates"))
    refreshed = Benchmarks.over(
        build_daily_panel(select_stores(merged, chain.read("retrain_requests")))
    )
    forecast_files.publish_forecasts(
        refreshed.forecasts(DEFAULTS.horizons), workspace.for_run("refresh")
    )
    return (
        forecast_files.read_forecasts(workspace)
        .groupBy("store_id", "model", "horizon")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("forecast_date").alias("first_date"),
            F.max("forecast_date").alias("last_date"),
            F.sum("predicted_sales").alias("total_predicted"),
            F.sum("lower_95").alias("total_lower_95"),
            F.sum("upper_95").alias("total_upper_95"),
            F.bool_or(F.col("published_by") == "refresh").alias("republished"),
        )
    )


def store_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store's nested summary to JSON, read it back and return its main fields."""
    workspace = Workspace.scratch(spark, "summaries")
    with RetailChain(spark, data_dir).benchmarks().cached() as benchmarks:
        catalog.write_summaries(benchmarks.summaries(), workspace)

    def get_score(model: Column | str, mode: str) -> Column:
        return F.filter(
            "scores", lambda entry: (entry["model"] == model) & (entry["mode"] == mode)
        )[0]

    return catalog.read_summaries(workspace).select(
        "store_id",
        "split_idx",
        "test_start",
        "test_end",
        F.size("test_dates").alias("n_test_dates"),
        "best_model",
        get_score(F.col("best_model"), "recursive")["rmse"].alias("best_rmse"),
        "insights.avg_sales",
        "insights.peak_dow",
        "insights.promo_lift_pct",
        F.size("segments").alias("n_segments"),
        get_score("profile", "one_step")["residual_quantiles"].alias(
            "residual_quantiles"
        ),
        "promo_scenario.*",
    )
