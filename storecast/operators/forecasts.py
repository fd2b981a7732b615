"""Transform log-scale model forecasts into planning tables.

Models return *paths*: one row per forecast, with the series' ``last_date`` and a ``pred_logs`` array. Models that
estimate their own uncertainty add a ``standard_errors`` array. Joins run before paths are exploded into daily
rows, which increases the row count by a factor of hundreds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.functions import measures
from storecast.functions.dates import week_start
from storecast.functions.measures import BOUND_COLUMNS, FORECAST_COLUMNS, QUANTILES
from storecast.functions.sql_text import columns_by_name
from storecast.operators.panel import CHART_DAYS, days_back
from storecast.operators.series import series_keys

PREVIEW_DAYS = 10

# Horizon in days for comparing promotion scenarios.
SCENARIO_DAYS = 30

# Sales this close to a bound count as inside the interval, allowing for rounding error from the log round trip.
INTERVAL_TOLERANCE = 0.001


def with_model_cards(paths: DataFrame, model_cards: DataFrame) -> DataFrame:
    """Join each path to its model's residual quantiles, recursive test ``rmse`` and ``is_best`` flag."""
    join_keys = [*series_keys(paths), "model"]
    return paths.join(
        model_cards.select(*join_keys, "is_best", "rmse", *QUANTILES, "band_offsets"),
        join_keys,
    )


def expand_horizons(paths: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Replicate each path per ``horizon``, so that one long forecast can be reused for shorter horizons."""
    return paths.withColumn("horizon", F.explode(F.lit(list(horizons))))


def explode_paths(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per ``step``, truncated to its ``horizon`` if present."""
    columns = paths.columns
    length = F.col("horizon") if "horizon" in columns else F.size("pred_logs")
    index = F.col("_index")
    daily_columns = {
        "step": index + 1,
        "forecast_date": F.date_add("last_date", index + 1),
    }
    if "standard_errors" in columns:
        daily_columns["se"] = F.get("standard_errors", index)
    steps = paths.select(
        "*", F.posexplode(F.slice("pred_logs", 1, length)).alias("_index", "pred_log")
    )
    return steps.withColumns(daily_columns).drop(
        "_index", "pred_logs", "standard_errors"
    )


def with_prediction_intervals(df: DataFrame) -> DataFrame:
    """Add the point forecast and its 80% and 95% prediction intervals in sales units, based on ``pred_log``.

    Intervals are Gaussian for rows with a standard error ``se`` and otherwise fall back to the model card's
    residual quantiles. Values are not clipped.
    """
    columns, candidates = df.columns, []
    if "se" in columns:
        candidates.append(measures.gaussian_offsets(F.col("se")))
    if set(QUANTILES) <= set(columns):
        candidates.append(measures.residual_offsets())
    offsets = {
        bound: F.coalesce(*(candidate[bound] for candidate in candidates))
        for bound in BOUND_COLUMNS
    }
    return df.withColumns(measures.forecast_with_intervals(F.col("pred_log"), offsets))


def explode_with_intervals(paths: DataFrame) -> DataFrame:
    """Explode paths into daily rows with prediction intervals."""
    return with_prediction_intervals(explode_paths(paths))


def explode_interval_bounds(paths: DataFrame) -> DataFrame:
    """Return one interval bound in sales units per path, step and probability in the model card's ``band_offsets``.

    Bounds are labelled by their central interval, so 0.05 gives 'lower_90'. Offsets follow ``with_prediction_intervals``.
    """
    probability = F.col("probability")
    level = F.round(100 * F.abs(2 * probability - 1)).cast("int")
    offset = F.coalesce(F.col("se") * F.col("z_score"), "quantile")
    bounds = explode_paths(paths).select("*", F.inline("band_offsets"))
    return bounds.select(
        *series_keys(paths),
        "model",
        "step",
        F.concat(F.when(probability < 0.5, "lower_").otherwise("upper_"), level).alias(
            "band"
        ),
        probability,
        "forecast_date",
        "pred_log",
        offset.alias("log_offset"),
        measures.to_sales(F.col("pred_log") + offset).alias("bound_sales"),
    )


def total_sales(pred_logs: Column) -> Column:
    """Convert an array of log predictions to sales units and sum them."""
    return F.aggregate(pred_logs, F.lit(0.0), lambda acc, x: acc + measures.to_sales(x))


def compute_promo_impact(paths: DataFrame) -> DataFrame:
    """Compare each series' forecast sales under the 'full' and 'none' promotion scenarios."""
    totals = [
        F.max(F.when(F.col("scenario") == scenario, F.col("total"))).alias(
            f"{scenario}_total"
        )
        for scenario in ("none", "full")
    ]
    none_total = F.col("none_total")
    full_total = F.col("full_total")
    n_days = F.col("n_days")
    return (
        paths.withColumn("total", total_sales(F.col("pred_logs")))
        .groupBy(*series_keys(paths))
        .agg(
            F.max("last_date").alias("origin"),
            F.max(F.size("pred_logs")).alias("n_days"),
            *totals,
        )
        .select(
            *series_keys(paths),
            F.date_add("origin", 1).alias("first_date"),
            F.date_add("origin", n_days).alias("last_date"),
            none_total,
            full_total,
            (none_total / n_days).alias("none_avg"),
            (full_total / n_days).alias("full_avg"),
            measures.percent_change(full_total, none_total).alias("lift_pct"),
        )
    )


def forecast_preview(forecasts: DataFrame, n_days: int = PREVIEW_DAYS) -> DataFrame:
    """Return the first ``n_days`` of each forecast with its prediction intervals."""
    preview = forecasts.filter(F.col("step") <= n_days)
    return preview.select(
        *series_keys(forecasts), "model", "step", "forecast_date", *FORECAST_COLUMNS
    )


def collect_recent_sales(n_days: int = CHART_DAYS) -> Column:
    """Build an aggregate that collects a series' last ``n_days`` of sales into ``recent_sales``, newest first."""
    recent = F.when(days_back() < n_days, F.struct(days_back(), "sales"))
    return F.sort_array(F.collect_list(recent))["sales"].alias("recent_sales")


def history_with_forecast(paths: DataFrame) -> DataFrame:
    """Build a chart timeline per path: its ``recent_sales`` followed by the forecast with prediction intervals.

    If a ``horizon`` column is present, the forecast is truncated to it and the column is retained.
    """
    horizon_columns = ["horizon"] if "horizon" in paths.columns else []
    length = "horizon" if horizon_columns else "size(pred_logs)"
    daily_columns = columns_by_name(
        timeline_date="date_add(last_date, step)",
        kind="if(step > 0, 'forecast', 'history')",
        sales="get(recent_sales, -step)",
        model="if(step > 0, model, null)",
        pred_log="get(pred_logs, step - 1)",
        se=(
            "get(standard_errors, step - 1)"
            if "standard_errors" in paths.columns
            else "double(null)"
        ),
    )
    steps = paths.selectExpr(
        "*", f"explode(sequence(1 - size(recent_sales), {length})) as step"
    )
    timeline = with_prediction_intervals(steps.withColumns(daily_columns))
    return timeline.select(
        *series_keys(paths),
        *horizon_columns,
        "timeline_date",
        "kind",
        "sales",
        "model",
        *FORECAST_COLUMNS,
    )


def stock_plan(forecasts: DataFrame) -> DataFrame:
    """Aggregate forecasts by week, using the 80% upper bound for staffing and the 95% one for safety stock."""
    safety_stock = F.greatest(F.col("upper_95") - F.col("predicted_sales"), F.lit(0.0))
    week = week_start(F.col("forecast_date")).alias("week_start")
    return forecasts.groupBy(*series_keys(forecasts), week, "model").agg(
        F.count("*").alias("n_days"),
        F.sum("predicted_sales").alias("expected_sales"),
        F.sum("upper_80").alias("staffing_sales"),
        F.sum(safety_stock).alias("safety_stock"),
    )


def interval_breach(level: int) -> Column:
    """Return 'below' or 'above' if ``sales`` is outside the interval for ``level`` (80 or 95), otherwise null."""
    sales = F.col("sales")
    is_below = sales < F.col(f"lower_{level}") - INTERVAL_TOLERANCE
    is_above = sales > F.col(f"upper_{level}") + INTERVAL_TOLERANCE
    return F.when(is_below, "below").when(is_above, "above")


def join_reported_sales(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """Inner join forecasts to cleaned reports on series and date, dropping unmatched days."""
    keys = series_keys(forecasts)
    daily_forecasts = forecasts.select(
        *keys, F.col("forecast_date").alias("sale_date"), "model", *FORECAST_COLUMNS
    )
    return daily_forecasts.join(reports, [*keys, "sale_date"])


def band_coverage(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """Evaluate issued forecasts against reported sales: MAE, bias and the number of days within each interval."""
    actual = F.col("sales")
    predicted = F.col("predicted_sales")
    return (
        join_reported_sales(forecasts, reports)
        .groupBy(*series_keys(forecasts), "model")
        .agg(
            F.count("*").alias("n_days"),
            measures.mae(actual, predicted).alias("mae"),
            F.avg(predicted - actual).alias("bias"),
            *(
                F.count_if(interval_breach(level).isNull()).alias(f"n_in_{level}")
                for level in (80, 95)
            ),
        )
    )
