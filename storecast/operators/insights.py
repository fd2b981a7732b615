"""Business summaries of sales: weekly and yearly seasonality, and the effect of promotions and holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.config import DAYS_PER_WEEK
from storecast.functions.cells import NO_HOLIDAY
from storecast.functions.dates import weekday_name
from storecast.functions.measures import RANKING_DECIMALS, mean_where, percent_change
from storecast.operators.series import series_keys

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum box-plot whisker length, as a multiple of the interquartile range.
WHISKER_IQR_MULTIPLIER = 1.5

# percentile_approx accuracy for pooled quartiles; the relative rank error is at most 1 / accuracy.
QUARTILE_ACCURACY = 1000


def _quartile_columns(quartiles: Column) -> dict[str, Column]:
    return {
        name: quartiles[position].cast("double")
        for position, name in enumerate(QUARTILES)
    }


def _filter_binary_promo(df: DataFrame) -> DataFrame:
    return df.filter(F.col("promo").isin(0, 1))


def _compute_sales_profile(panel: DataFrame, period: Column) -> DataFrame:
    grouped = panel.groupBy(*series_keys(panel), period)
    return grouped.agg(F.count("*").alias("n_days"), F.avg("sales").alias("avg_sales"))


def compute_weekday_profile(panel: DataFrame) -> DataFrame:
    """Compute mean sales per series and weekday (Monday = 0), including closed days."""
    return _compute_sales_profile(panel, F.weekday("sale_date").alias("day_of_week"))


def compute_monthly_profile(panel: DataFrame) -> DataFrame:
    """Compute mean daily sales per series and calendar month, across all years."""
    return _compute_sales_profile(panel, F.month("sale_date").alias("month"))


def compute_store_insights(panel: DataFrame) -> DataFrame:
    """Compute each series' mean sales, peak and trough weekday, promotion lift and holiday effect in one aggregation.

    Ties resolve to the earlier weekday. A percent change is null if either group is empty or the baseline is 0.
    """
    sales = F.col("sales")
    promo = F.col("promo")
    weekday = F.weekday("sale_date")
    is_holiday = F.col("state_holiday") != NO_HOLIDAY
    summary = panel.groupBy(*series_keys(panel)).agg(
        F.avg(sales).alias("avg_sales"),
        F.array(
            *(mean_where(sales, weekday == day) for day in range(DAYS_PER_WEEK))
        ).alias("weekday_means"),
        percent_change(
            mean_where(sales, promo == 1), mean_where(sales, promo == 0)
        ).alias("promo_lift_pct"),
        (100 * F.avg(promo)).alias("promo_days_pct"),
        percent_change(
            mean_where(sales, is_holiday), mean_where(sales, ~is_holiday)
        ).alias("holiday_delta_pct"),
        (100 * F.avg(is_holiday.cast("int"))).alias("holiday_days_pct"),
    )
    means = F.col("weekday_means")
    extremes = {"peak_dow": F.array_max(means), "trough_dow": F.array_min(means)}
    return summary.withColumns(
        {
            name: weekday_name(F.array_position(means, extreme) - 1)
            for name, extreme in extremes.items()
        }
    )


def compute_promo_distribution(panel: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of each series' sales, with and without promotion."""
    group_keys = [*series_keys(panel), "promo"]
    quartiles = F.percentile("sales", list(QUARTILES.values())).over(
        Window.partitionBy(*group_keys)
    )
    sales = F.col("sales")
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = sales.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        _filter_binary_promo(panel)
        .withColumn("quartiles", quartiles)
        .withColumns(_quartile_columns(F.col("quartiles")))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_days"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.least(F.when(is_inlier, sales), q1)).alias("whisker_low"),
            F.max(F.greatest(F.when(is_inlier, sales), q3)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )


def compute_promo_lift_by_weekday(reports: DataFrame) -> DataFrame:
    """Compute and rank promotion lift per series and weekday, comparing only open days of the same weekday.

    Repartitioning by series lets the aggregation and the ranking window share one shuffle.
    """
    keys = series_keys(reports)
    sales = F.col("sales")
    is_promo = F.col("promo") == 1
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("lift_pct", RANKING_DECIMALS).desc(), "day_of_week"
    )
    return (
        _filter_binary_promo(reports)
        .filter(F.col("is_open") == 1)
        .select(*keys, "sale_date", "sales", "promo")
        .repartition(*keys)
        .groupBy(*keys, F.weekday("sale_date").alias("day_of_week"))
        .agg(
            F.count_if(is_promo).alias("n_promo"),
            F.count_if(~is_promo).alias("n_plain"),
            mean_where(sales, is_promo).alias("avg_promo"),
            mean_where(sales, ~is_promo).alias("avg_plain"),
        )
        .filter((F.col("n_promo") > 0) & (F.col("avg_plain") > 0))
        .withColumn("lift_pct", percent_change(F.col("avg_promo"), F.col("avg_plain")))
        .withColumn("lift_rank", F.row_number().over(rank_window))
    )


def compute_segment_insights(insights: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up store insights by store type and assortment, by store type alone, and for the whole chain."""
    keys = series_keys(insights)
    grain = F.when(F.grouping("store_type") == 1, "chain").when(
        F.grouping("assortment") == 1, "type"
    )
    segments = (
        insights.join(stores.select(*keys, "store_type", "assortment"), keys, "left")
        .rollup("store_type", "assortment")
        .agg(
            grain.otherwise("segment").alias("grain"),
            F.count("*").alias("n_stores"),
            F.avg("avg_sales").alias("avg_sales"),
            F.min("promo_lift_pct").alias("min_lift_pct"),
            F.avg("promo_lift_pct").alias("avg_lift_pct"),
            F.max("promo_lift_pct").alias("max_lift_pct"),
            F.avg("holiday_delta_pct").alias("avg_holiday_delta_pct"),
        )
    )
    return segments.select("grain", *segments.drop("grain").columns)


def compute_pooled_promo_quartiles(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute approximate sales quartiles per store type, with and without promotion.

    Store types can be heavily skewed, so this shuffles mergeable sketches instead of raw values.
    """
    keys = series_keys(panel)
    quartiles = F.percentile_approx(
        "sales", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        _filter_binary_promo(panel)
        .join(stores.select(*keys, "store_type"), keys, "left")
        .groupBy("store_type", "promo")
        .agg(F.count("*").alias("n_days"), quartiles.alias("quartiles"))
        .withColumns(_quartile_columns(F.col("quartiles")))
        .drop("quartiles")
    )
