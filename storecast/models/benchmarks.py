"""Two benchmarks that need no training and serve as baselines for the trained models.

'lag7' repeats last week. 'profile' predicts the mean log sales of training days with the same weekday and promotion
flag, falling back to the weekday mean. Both are window functions that reuse the panel's partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, DAYS_PER_WEEK, Settings
from storecast.functions import measures
from storecast.functions.arrays import repeat_to_length
from storecast.functions.measures import RANKING_DECIMALS
from storecast.functions.sql_text import columns_by_name
from storecast.operators import evaluation, forecasts
from storecast.operators.insights import compute_store_insights
from storecast.operators.panel import CHART_DAYS, days_back
from storecast.operators.series import series_keys, window_clauses
from storecast.operators.splits import with_split
from storecast.operators.summaries import build_summaries
from storecast.runtime import cached

# Listed in tie-break order.
BENCHMARKS = ("lag7", "profile")

# Each benchmark's prediction column: by mode for backtests, and by scenario for future dates on the same weekday.
_BACKTEST_COLUMNS = {
    "lag7": {"one_step": "week_ago", "recursive": "last_train_week"},
    "profile": {"one_step": "profile", "recursive": "profile"},
}
_SCENARIO_COLUMNS = {
    "lag7": {"repeat": "log_sales", "none": "log_sales", "full": "log_sales"},
    "profile": {
        "repeat": "profile",
        "none": "profile_without_promo",
        "full": "profile_with_promo",
    },
}


def _unpivot_predictions(
    variant_col: str, columns: dict[str, dict[str, str]]
) -> Column:
    """Unpivot the prediction columns into rows of ``model``, ``variant_col`` and ``pred_log``."""
    rows = [
        f"'{model}', '{label}', {name}"
        for model, names in columns.items()
        for label, name in names.items()
    ]
    return F.expr(
        f"stack({len(rows)}, {', '.join(rows)}) as (model, {variant_col}, pred_log)"
    )


def _repeat_last_week(column: str, horizon: int) -> Column:
    """Aggregate the column's values from the series' last seven days into an array, repeated up to the horizon."""
    last_week = F.collect_list(
        F.when(days_back() < DAYS_PER_WEEK, F.struct("sale_date", column))
    )
    return repeat_to_length(F.sort_array(last_week)[column], F.lit(horizon)).alias(
        "pred_logs"
    )


@dataclass(frozen=True)
class Benchmarks:
    """Backtests, forecasts and summaries of both benchmarks. ``days`` is a train/test panel with their predictions."""

    days: DataFrame
    settings: Settings

    @classmethod
    def over(cls, panel: DataFrame, settings: Settings = DEFAULTS) -> Benchmarks:
        """Build the benchmarks for series with at least a week of training days."""
        keys = series_keys(panel)
        series_window, _ = window_clauses(panel)
        # Order each weekday partition by promotion flag so the weekday and promotion windows share one sort.
        window_spec = f"partition by {', '.join(keys)}, weekday order by promo"
        weekday_window = f"over ({window_spec} rows between unbounded preceding and unbounded following)"
        promo_window = f"over ({window_spec} range between current row and current row)"

        def build_profile_sql(window: str, condition: str = "true") -> str:
            weekday_mean = f"avg(if(is_train, log_sales, null)) {weekday_window}"
            return f"coalesce(avg(if(is_train and {condition}, log_sales, null)) {window}, {weekday_mean})"

        columns = columns_by_name(
            profile=build_profile_sql(promo_window),
            profile_without_promo=build_profile_sql(weekday_window, "promo = 0"),
            profile_with_promo=build_profile_sql(weekday_window, "promo = 1"),
            last_train_week=f"max_by(log_sales, if(is_train, day_index, null)) {weekday_window}",
        )
        projected = panel.select(
            *keys,
            "sale_date",
            "day_index",
            "n_days",
            "sales",
            "log_sales",
            "promo",
            "state_holiday",
        )
        days = with_split(projected, settings).filter(
            F.col("split_idx") >= DAYS_PER_WEEK
        )
        days = days.withColumns(
            columns_by_name(
                week_ago=f"lag(log_sales, {DAYS_PER_WEEK}) {series_window}",
                weekday="weekday(sale_date)",
            )
        )
        return cls(evaluation.with_naive_mae(days).withColumns(columns), settings)

    @contextmanager
    def cached(self) -> Iterator[Benchmarks]:
        """Yield a cached copy, so a job that derives several results computes the benchmarks only once."""
        with cached(self.days, by=series_keys(self.days)) as days:
            yield Benchmarks(days, self.settings)

    def predictions(self) -> DataFrame:
        """Return both benchmarks' predictions for every test day, in both modes."""
        return evaluation.with_prediction_columns(
            evaluation.select_holdout_days(self.days).select(
                "*", _unpivot_predictions("mode", _BACKTEST_COLUMNS)
            )
        )

    def cards(self) -> DataFrame:
        """Build the model cards, which identify each series' better benchmark."""
        return evaluation.build_model_cards(
            evaluation.build_scorecard(self.predictions()), BENCHMARKS, RANKING_DECIMALS
        )

    def scenario_paths(self, model: str, horizon: int) -> DataFrame:
        """Return one benchmark's forecast path from each series' last day under each promotion scenario."""
        return (
            self.days.filter(days_back() < DAYS_PER_WEEK)
            .select(
                "*", _unpivot_predictions("scenario", {model: _SCENARIO_COLUMNS[model]})
            )
            .groupBy(*series_keys(self.days), "model", "scenario")
            .agg(
                F.max("sale_date").alias("last_date"),
                _repeat_last_week("pred_log", horizon),
            )
        )

    def outlook(self, horizon: int) -> DataFrame:
        """Compute both benchmarks' 'repeat' paths, plus prediction interval and chart inputs, in a single pass."""
        keys = series_keys(self.days)
        is_test = ~F.col("is_train")

        def build_forecast_struct(model: str) -> Column:
            one_step = F.col(_BACKTEST_COLUMNS[model]["one_step"])
            recursive = F.col(_BACKTEST_COLUMNS[model]["recursive"])
            return F.struct(
                F.lit(model).alias("model"),
                F.lit("repeat").alias("scenario"),
                _repeat_last_week(_SCENARIO_COLUMNS[model]["repeat"], horizon),
                measures.band_quantiles(
                    F.when(is_test, F.col("log_sales") - one_step)
                ).alias("residual_quantiles"),
                measures.rmse(
                    F.when(is_test, F.col("sales")), measures.to_sales(recursive)
                ).alias("rmse"),
            )

        forecast_structs = F.array(*map(build_forecast_struct, BENCHMARKS))
        paths = (
            self.days.filter(is_test | (days_back() < CHART_DAYS))
            .groupBy(*keys)
            .agg(
                F.max("sale_date").alias("last_date"),
                forecasts.collect_recent_sales(),
                forecast_structs.alias("both"),
            )
            .select(*keys, "last_date", "recent_sales", F.inline_outer("both"))
        )
        return evaluation.with_best_model(
            evaluation.with_quantile_columns(paths), BENCHMARKS, RANKING_DECIMALS
        )

    def forecasts(self, horizons: Sequence[int]) -> DataFrame:
        """Return daily forecasts with intervals per benchmark and horizon, flagging the better one ``is_best``."""
        return forecasts.explode_with_intervals(
            forecasts.expand_horizons(self.outlook(max(horizons)), horizons)
        )

    def summaries(self) -> DataFrame:
        """Build one summary per series. Segment errors and promotion scenarios use the 'profile' benchmark."""
        predictions = self.predictions()
        scores = evaluation.build_scorecard(predictions)
        return build_summaries(
            scores,
            evaluation.build_model_cards(scores, BENCHMARKS, RANKING_DECIMALS),
            compute_store_insights(self.days),
            evaluation.error_segments(predictions, "profile"),
            forecasts.compute_promo_impact(
                self.scenario_paths("profile", forecasts.SCENARIO_DAYS)
            ),
            self.settings,
        )
