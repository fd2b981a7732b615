"""Training summaries: one nested record of training results per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, Settings
from storecast.operators.evaluation import METRICS, build_leaderboard
from storecast.operators.series import nest_non_key_columns, series_keys


def build_summaries(
    scores: DataFrame,
    model_cards: DataFrame,
    insights: DataFrame,
    segments: DataFrame,
    promo_impact: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Nest a series' scorecard, best model, insights, error segments and promotion impact in one record."""
    keys = series_keys(scores)
    score_struct = F.struct(
        "model", "mode", *METRICS, "residual_quantiles", "band_offsets"
    )
    backtests = scores.groupBy(*keys).agg(
        F.lit(settings.split_ratio).alias("split_ratio"),
        F.lit(settings.band_mode).alias("band_mode"),
        F.max("split_idx").alias("split_idx"),
        F.min("test_start").alias("test_start"),
        F.max("test_end").alias("test_end"),
        F.sort_array(F.collect_list(score_struct)).alias("scores"),
    )
    segment_lists = (
        nest_non_key_columns(segments, "segment")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("segment")).alias("segments"))
    )
    return (
        backtests.join(build_leaderboard(model_cards).select(*keys, "best_model"), keys)
        .join(nest_non_key_columns(insights, "insights"), keys)
        .join(segment_lists, keys)
        .join(
            nest_non_key_columns(
                promo_impact.select(*keys, "none_avg", "full_avg"), "promo_scenario"
            ),
            keys,
        )
        .withColumn("test_dates", F.sequence("test_start", "test_end"))
    )
