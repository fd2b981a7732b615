"""Generate rows for the forecast horizon, with the features that are known in advance.

A *forecast origin* is one row per series with its recent history. A *forecast spec* adds a ``scenario`` and a
``horizon`` to an origin. Future rows are generated from specs, preserving the existing partitioning by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.config import SCENARIOS, DAYS_PER_WEEK
from storecast.functions.arrays import collect_ordered_list
from storecast.operators.calendars import with_calendar_code
from storecast.operators.features import with_known_features
from storecast.operators.panel import select_recent_history
from storecast.operators.series import series_keys

# Historical columns required by the models, in addition to the date.
OBSERVED_COLUMNS = ("log_sales", "promo", "state_holiday", "school_holiday")


def get_forecast_origins(
    panel: DataFrame, lookback_days: int = 0, observed: Sequence[str] = OBSERVED_COLUMNS
) -> DataFrame:
    """Return each series' ``last_date`` and ``recent`` history: ``lookback_days`` (at least a week), newest first."""
    return (
        select_recent_history(panel, max(lookback_days, DAYS_PER_WEEK))
        .groupBy(*series_keys(panel))
        .agg(
            F.max("sale_date").alias("last_date"),
            collect_ordered_list(F.struct(*observed), "days_back").alias("recent"),
        )
    )


def build_forecast_specs(
    origins: DataFrame, horizon: int, scenarios: Sequence[str] = ("repeat",)
) -> DataFrame:
    """Build one forecast spec per series and scenario, all with the same horizon."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, got {horizon}")
    if unknown := sorted(set(scenarios) - set(SCENARIOS)):
        raise ValueError(
            f"Unknown promotion scenarios {unknown}; choose from {SCENARIOS}"
        )
    return origins.select(
        "*",
        F.lit(horizon).alias("horizon"),
        F.explode(F.lit(list(scenarios))).alias("scenario"),
    )


def expand_scenario_days(specs: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Explode each spec into one row per ``step``, with its ``sale_date`` and the scenario's ``promo`` flag.

    Step 1 is the first future day, preceded by ``lookback_days`` historical rows with their observed flags. Under
    'repeat', weekdays missing from a very short series default to no promotion.
    """
    step = F.col("step")
    scenario = F.col("scenario")
    recent_promo = F.col("recent_promo")
    promo = (
        F.when(step < 1, F.get(recent_promo, -step))
        .when(
            scenario == "repeat",
            F.coalesce(
                F.get(recent_promo, F.pmod(-step, F.lit(DAYS_PER_WEEK))), F.lit(0)
            ),
        )
        .otherwise((scenario == "full").cast("int"))
    )
    return (
        specs.withColumn("recent_promo", F.col("recent.promo"))
        .withColumn("step", F.explode(F.sequence(F.lit(1 - lookback_days), "horizon")))
        .withColumns({"sale_date": F.date_add("last_date", step), "promo": promo})
        .drop("recent_promo")
    )


def build_future_days(specs: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Build daily scenario rows using the panel's column names.

    Future days are assumed open with no school holiday, take their state holiday from the calendar and have null
    sales. Lookback days retain their observed values.
    """
    observation = F.get("recent", -F.col("step"))
    return with_calendar_code(expand_scenario_days(specs, lookback_days)).select(
        *series_keys(specs),
        "scenario",
        "step",
        "sale_date",
        "promo",
        observation["log_sales"].alias("log_sales"),
        F.coalesce(observation["state_holiday"], "calendar_code").alias(
            "state_holiday"
        ),
        F.coalesce(observation["school_holiday"], F.lit(0)).alias("school_holiday"),
    )


def future_frame(specs: DataFrame, stores: DataFrame) -> DataFrame:
    """Build each spec's future rows with all features known in advance. Series without metadata are dropped."""
    features = with_known_features(build_future_days(specs), stores)
    return features.withColumn("is_open", F.lit(1)).withColumnRenamed(
        "sale_date", "forecast_date"
    )
