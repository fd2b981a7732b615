"""Model-agnostic evaluation of holdout predictions.

*Predictions* have one row per series, ``model``, ``mode`` and test day. In 'one_step' mode a model uses all actual
sales before the predicted day; in 'recursive' mode it uses only the training data and its own earlier predictions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, DAYS_PER_WEEK, Settings
from storecast.functions import measures
from storecast.functions.arrays import collect_ordered_list
from storecast.functions.cells import NO_HOLIDAY
from storecast.functions.measures import QUANTILES, RANKING_DECIMALS
from storecast.functions.sql_text import aliased_columns
from storecast.operators.forecasts import explode_paths
from storecast.operators.series import series_window, series_keys, unbounded_window

METRICS = ("mae", "rmse", "mape", "mase")

# Holdout columns required for scoring.
ACTUAL_COLUMNS = (
    "sale_date",
    "actual_sales",
    "actual_log",
    "promo",
    "state_holiday",
    "split_idx",
    "naive_mae",
)

# percentile_approx accuracy for pooled residual quantiles; the relative rank error is at most 1 / accuracy.
POOLED_QUANTILE_ACCURACY = 10_000


def with_naive_mae(panel: DataFrame) -> DataFrame:
    """Add ``naive_mae``, the MAE of a weekly seasonal naive forecast over each series' training period."""
    window = series_window(panel)
    weekly_change = F.when(
        F.col("is_train"),
        F.abs(F.col("sales") - F.lag("sales", DAYS_PER_WEEK).over(window)),
    )
    changes = panel.withColumn("_weekly_change", weekly_change)
    return changes.withColumn(
        "naive_mae", F.avg("_weekly_change").over(unbounded_window(window))
    ).drop("_weekly_change")


def select_holdout_days(panel: DataFrame) -> DataFrame:
    """Return the test rows of a split panel, with a 1-based ``step`` and the sales columns renamed as actuals."""
    return (
        panel.filter(~F.col("is_train"))
        .withColumn("step", F.col("day_index") - F.col("split_idx") + 1)
        .withColumnsRenamed({"sales": "actual_sales", "log_sales": "actual_log"})
    )


def with_prediction_columns(df: DataFrame) -> DataFrame:
    """Derive predicted sales and log residuals for test rows that have ``model``, ``mode`` and ``pred_log``."""
    return df.select(
        *series_keys(df),
        "model",
        "mode",
        "step",
        *ACTUAL_COLUMNS,
        "pred_log",
        measures.to_sales(F.col("pred_log")).alias("predicted_sales"),
        (F.col("actual_log") - F.col("pred_log")).alias("residual"),
    )


def align_predictions(paths: DataFrame, panel: DataFrame) -> DataFrame:
    """Explode paths that start on the first test day and attach each day's ``ACTUAL_COLUMNS``.

    Actuals are collected into one row per series before the join. This avoids reshuffling the panel and keeps
    each series' predictions contiguous and ordered.
    """
    keys = series_keys(panel)
    holdout_by_series = select_holdout_days(with_naive_mae(panel)).groupBy(*keys)
    actuals = holdout_by_series.agg(
        collect_ordered_list(F.struct(*ACTUAL_COLUMNS), "step").alias("actuals")
    )
    exploded = explode_paths(paths.join(actuals, keys))
    return exploded.select(
        "*",
        *aliased_columns(
            **{name: f"actuals[step - 1].{name}" for name in ACTUAL_COLUMNS}
        ),
    ).drop("actuals")


def _error_metric_columns() -> list[Column]:
    sales_columns = F.col("actual_sales"), F.col("predicted_sales")
    return [
        measures.mae(*sales_columns).alias("mae"),
        measures.rmse(*sales_columns).alias("rmse"),
        measures.mape(*sales_columns).alias("mape"),
    ]


def build_scorecard(predictions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the test period, error metrics and exact residual quantiles per series, model and mode.

    Spark prunes any aggregates that the caller does not select.
    """
    scores = predictions.groupBy(*series_keys(predictions), "model", "mode").agg(
        F.max("split_idx").alias("split_idx"),
        F.count("*").alias("n_test"),
        F.min("sale_date").alias("test_start"),
        F.max("sale_date").alias("test_end"),
        F.max("naive_mae").alias("naive_mae"),
        *_error_metric_columns(),
        measures.mase(
            F.col("actual_sales"), F.col("predicted_sales"), F.col("naive_mae")
        ).alias("mase"),
        measures.band_quantiles("residual").alias("residual_quantiles"),
        measures.interval_offsets("residual", settings.band_probabilities).alias(
            "band_offsets"
        ),
    )
    return with_quantile_columns(scores)


def with_quantile_columns(scores: DataFrame) -> DataFrame:
    """Expand the ``residual_quantiles`` array into one column per quantile."""
    return scores.withColumns(
        {name: F.expr(f"residual_quantiles[{i}]") for i, name in enumerate(QUANTILES)}
    )


def error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, MAPE and MASE on the original sales scale, per series, model and mode."""
    return build_scorecard(predictions).select(
        *series_keys(predictions), "model", "mode", "n_test", *METRICS
    )


def residual_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the log residual quantiles used for prediction intervals, per series, model and mode."""
    return build_scorecard(predictions).select(
        *series_keys(predictions), "model", "mode", "n_test", *QUANTILES
    )


def _pick_values_where(condition: str, names: Iterable[str]) -> list[Column]:
    """Build aggregates that take the named columns from the single row per group matching ``condition``."""
    return aliased_columns(
        **{name: f"max({name}) filter (where {condition})" for name in names}
    )


def with_best_model(
    model_cards: DataFrame, preference: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Flag the model with the lowest ``rmse`` per series as ``is_best`` and add the runner-up's RMSE.

    RMSE is rounded to ``decimals`` for ranking, if given. Ties are broken by ``preference`` order.
    """
    error = F.col("rmse") if decimals is None else F.round("rmse", decimals)
    tie_break = F.array_position(F.lit(list(preference)), F.col("model"))
    rank_window = Window.partitionBy(*series_keys(model_cards)).orderBy(
        error.asc_nulls_last(), tie_break
    )
    return model_cards.withColumns(
        {
            "is_best": F.row_number().over(rank_window) == 1,
            "runner_up_rmse": F.lead("rmse").over(rank_window),
        }
    )


def build_model_cards(
    scores: DataFrame,
    preference: Sequence[str],
    decimals: int | None = None,
    band_mode: str = "one_step",
) -> DataFrame:
    """Return one row per series and model with recursive metrics, interval quantiles and the ``is_best`` flag."""
    model_cards = scores.groupBy(*series_keys(scores), "model").agg(
        *_pick_values_where(
            "mode = 'recursive'", ("test_start", "test_end", "n_test", *METRICS)
        ),
        *_pick_values_where(f"mode = '{band_mode}'", (*QUANTILES, "band_offsets")),
    )
    return with_best_model(model_cards, preference, decimals)


def build_leaderboard(model_cards: DataFrame) -> DataFrame:
    """Return the best model per series with its recursive metrics and the runner-up's RMSE."""
    return model_cards.filter("is_best").select(
        *series_keys(model_cards),
        F.col("model").alias("best_model"),
        *METRICS,
        "runner_up_rmse",
    )


def compare_models(model_cards: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the test period, each model's recursive RMSE, and the best model with its metrics, per series."""
    return model_cards.groupBy(*series_keys(model_cards)).agg(
        *_pick_values_where("is_best", ("test_start", "test_end", "n_test")),
        *aliased_columns(
            **{
                f"rmse_{model}": f"max(rmse) filter (where model = '{model}')"
                for model in models
            }
        ),
        *aliased_columns(best_model="max(model) filter (where is_best)"),
        *_pick_values_where("is_best", METRICS),
    )


def error_segments(predictions: DataFrame, model: str) -> DataFrame:
    """Compute a model's one-step errors by promotion, weekday and holiday, ranked worst first per dimension."""
    keys = series_keys(predictions)
    dimensions = {
        "promo": F.col("promo"),
        "day_of_week": F.weekday("sale_date"),
        "holiday": (F.col("state_holiday") != NO_HOLIDAY).cast("int"),
    }
    # Unlike grouping sets, inline() preserves the existing partitioning by series.
    segment_structs = [
        F.struct(F.lit(name).alias("dimension"), segment.alias("segment"))
        for name, segment in dimensions.items()
    ]
    rank_window = Window.partitionBy(*keys, "dimension").orderBy(
        F.round("mae", RANKING_DECIMALS).desc(), "segment"
    )
    return (
        predictions.filter((F.col("model") == model) & (F.col("mode") == "one_step"))
        .select(
            *keys,
            "actual_sales",
            "predicted_sales",
            F.inline(F.array(*segment_structs)),
        )
        .groupBy(*keys, "dimension", "segment")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("actual_sales").alias("mean_actual"),
            *_error_metric_columns(),
        )
        .withColumn("error_rank", F.row_number().over(rank_window))
    )


def error_by_lead(predictions: DataFrame) -> DataFrame:
    """Compute log-scale errors across all series, per model and lead time in weeks from the end of training."""
    residual = F.col("residual")
    is_recursive = F.col("mode") == "recursive"
    step_offset = F.col("step") - 1
    lead_week = (
        (F.floor(step_offset / DAYS_PER_WEEK) + 1).cast("int").alias("lead_week")
    )
    return predictions.groupBy("model", lead_week).agg(
        # Every series in a lead week has that week's first step, so counting those avoids a distinct count.
        F.count_if(is_recursive & (step_offset % DAYS_PER_WEEK == 0)).alias("n_stores"),
        F.count_if(is_recursive).alias("n_days"),
        measures.mean_where(F.abs(residual), is_recursive).alias("recursive_mae"),
        measures.mean_where(F.abs(residual), ~is_recursive).alias("one_step_mae"),
        measures.mean_where(residual, is_recursive).alias("recursive_bias"),
    )


def compute_pooled_residual_quantiles(predictions: DataFrame) -> DataFrame:
    """Approximate residual quantiles across all series, per model and mode, using mergeable sketches."""
    probabilities = list(QUANTILES.values())
    estimates = F.percentile_approx("residual", probabilities, POOLED_QUANTILE_ACCURACY)
    quantile_map = F.map_from_arrays(F.lit(probabilities), "estimates")
    return (
        predictions.groupBy("model", "mode")
        .agg(F.count("*").alias("n_residuals"), estimates.alias("estimates"))
        .select(
            "model",
            "mode",
            F.explode(quantile_map).alias("probability", "estimate"),
            "n_residuals",
        )
    )
