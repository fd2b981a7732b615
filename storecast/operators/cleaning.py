"""Clean raw daily reports into one typed row per store and date, and store metadata into one row per store."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.functions import cells
from storecast.functions.sql_text import (
    columns_by_name,
    to_sql_literals,
    aliased_columns,
)
from storecast.operators.series import select_stores, series_keys
from storecast.runtime import ensure_parallelism, estimate_task_count

# Maps each numeric daily fact to its raw source column and target type.
NUMERIC_FACT_SOURCES = {
    "sales": ("sales_amount", "bigint"),
    "customers": ("customers", "bigint"),
    "is_open": ("is_open", "int"),
    "promo": ("promo", "int"),
    "school_holiday": ("school_holiday", "int"),
}
DAILY_FACT_COLUMNS = (
    "sales",
    "customers",
    "is_open",
    "promo",
    "state_holiday",
    "school_holiday",
)

STORE_ATTRIBUTES = (
    "store_type",
    "assortment",
    "competition_distance",
    "competition_since_month",
    "competition_since_year",
    "promo2_enrolled",
    "promo2_since_week",
    "promo2_since_year",
    "promo2_months",
)

# Skew threshold: a store with more raw reports than this is too large to shuffle to a single task.
BUSY_STORE_REPORTS = 50_000


def filter_valid_reports(raw: DataFrame) -> DataFrame:
    """Keep rows with a store id and a valid date, and cast ``sale_date`` to a date. Does not deduplicate."""
    valid = raw.filter(f"store_id is not null and {cells.is_date('sale_date')}")
    return valid.withColumns(columns_by_name(sale_date="try_cast(sale_date as date)"))


def get_invalid_reports(raw: DataFrame) -> DataFrame:
    """Return the distinct reports that fail validation, with their raw values and a rejection ``reason``."""
    reason = f"""case
        when store_id is null then 'missing_store'
        when {cells.is_date("sale_date")} then null
        when {cells.is_blank("sale_date")} then 'missing_date'
        else 'unreadable_date'
    end"""
    return (
        raw.withColumns(columns_by_name(reason=reason))
        .filter("reason is not null")
        .distinct()
    )


def deduplicate_by_day(df: DataFrame, *order_by: Column) -> DataFrame:
    """Keep the first row per series and date, sorted by ``order_by``.

    Spark runs this as a window group limit on both sides of the shuffle: each task emits at most one row per store
    and date, and a skewed store's dates are spread across tasks.
    """
    day_window = Window.partitionBy(*series_keys(df), "sale_date").orderBy(*order_by)
    return (
        df.withColumn("_place", F.row_number().over(day_window))
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_reports(reports: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the most recently received report per store and date, breaking ties by highest ``report_id``."""
    return deduplicate_by_day(
        reports, F.desc("received_at"), F.desc("report_id"), *tie_breakers
    )


def parse_fact_columns() -> list[Column]:
    """Parse the daily facts from the raw string columns. The ISO weekday (Monday = 1) is derived from the date."""
    facts = {
        name: cells.parse_integer_or_zero(source, dtype)
        for name, (source, dtype) in NUMERIC_FACT_SOURCES.items()
    }
    facts["state_holiday"] = cells.parse_holiday_code("state_holiday")
    return aliased_columns(
        **{name: facts[name] for name in DAILY_FACT_COLUMNS},
        iso_weekday="weekday(sale_date) + 1",
    )


def clean_reports(raw: DataFrame) -> DataFrame:
    """Return one typed row per store and date from the latest valid report. Unparseable numbers become 0.

    Reports are sorted on both sides of the shuffle, so this increases the session's parallelism for large tables.
    """
    ensure_parallelism(raw)
    return get_latest_reports(filter_valid_reports(raw)).select(
        *series_keys(raw),
        "sale_date",
        "report_id",
        "received_at",
        *parse_fact_columns(),
        *aliased_columns(note="nullif(note, '')"),
    )


def repartition_by_series(raw: DataFrame) -> DataFrame:
    """Repartition raw reports by series so that ``clean_reports`` and ``build_daily_panel`` need no further shuffle.

    Eagerly counts reports per store. Skewed stores are first validated and deduplicated across many tasks.
    """
    counts = raw.filter("store_id is not null").groupBy("store_id").count()
    if skewed_store_ids := [
        row.store_id
        for row in counts.filter(F.col("count") > BUSY_STORE_REPORTS).collect()
    ]:
        deduped = get_latest_reports(
            filter_valid_reports(select_stores(raw, skewed_store_ids))
        )
        deduped_raw = deduped.withColumn(
            "sale_date", F.col("sale_date").cast(raw.schema["sale_date"].dataType)
        )
        raw = raw.filter(
            f"store_id not in ({to_sql_literals(skewed_store_ids)})"
        ).unionByName(deduped_raw)
    keys = series_keys(raw)
    n_partitions = estimate_task_count(raw)
    return (
        raw.repartition(n_partitions, *keys) if n_partitions else raw.repartition(*keys)
    )


def nullify_invalid_attributes(stores: DataFrame) -> DataFrame:
    """Replace empty strings and out-of-range distances, months, weeks and years with null."""
    year_rule = f"between {cells.FIRST_YEAR} and {cells.LAST_YEAR}"
    rules = {
        "store_type": "!= ''",
        "assortment": "!= ''",
        # Spark sorts NaN above infinity, so the upper bound excludes both.
        "competition_distance": f"between 0 and {sys.float_info.max}",
        "competition_since_month": "between 1 and 12",
        "competition_since_year": year_rule,
        "promo2_since_week": "between 1 and 53",
        "promo2_since_year": year_rule,
        "promo2_months": "!= ''",
    }
    return stores.withColumns(
        columns_by_name(
            **{name: f"if({name} {rule}, {name}, null)" for name, rule in rules.items()}
        )
    )


def clean_metadata(raw_stores: DataFrame) -> DataFrame:
    """Keep each store's first row in the file and nullify invalid attributes; ``n_rows`` is its raw row count."""
    first_rows = (
        raw_stores.filter("store_id is not null")
        .groupBy("store_id")
        .agg(
            *aliased_columns(
                first_row=f"min_by(struct({', '.join(STORE_ATTRIBUTES)}), row_id)",
                n_rows="count(*)",
            )
        )
    )
    return nullify_invalid_attributes(
        first_rows.select("store_id", "first_row.*", "n_rows")
    )
