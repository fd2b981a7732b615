"""Series keys, window specifications and join helpers.

Each store is one series. Store IDs in uploaded files are scoped to their upload, so ``upload_id`` is part of the
key whenever that column is present. Once reports are deduplicated to one per day, a series' size is bounded by its
date range, regardless of the raw row count. This makes it safe to process a series in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storecast.functions.sql_text import to_sql_literals

KEY_COLUMNS = ("upload_id", "store_id")

# Maximum number of stores that ``select_stores`` converts from a DataFrame into an IN filter.
MAX_LISTED_STORES = 10_000

# Number of salt buckets across which ``salted_join`` can distribute the rows of one key.
LOOKUP_SALT_BUCKETS = 1024

# Broadcast threshold for ``filter_by_days``, and its size estimates per series and per 64-bit bitmap word.
MAX_BITMAP_BYTES = 128 << 20
_BYTES_PER_SERIES, _BYTES_PER_WORD = 100, 12


def series_keys(df: DataFrame) -> list[str]:
    """Return the series key columns present in ``df``."""
    columns = df.columns
    return [key for key in KEY_COLUMNS if key in columns]


def series_window(df: DataFrame) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*series_keys(df)).orderBy("sale_date")


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the whole partition, keeping its ordering so that related windows share a sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def window_clauses(df: DataFrame) -> tuple[str, str]:
    """Return the SQL OVER clauses equivalent to ``series_window`` and its ``unbounded_window``."""
    window_spec = f"partition by {', '.join(series_keys(df))} order by sale_date"
    return (
        f"over ({window_spec})",
        f"over ({window_spec} rows between unbounded preceding and unbounded following)",
    )


def select_stores(df: DataFrame, stores: DataFrame | Iterable[int] | None) -> DataFrame:
    """Filter by a list of store IDs or a DataFrame of series keys; ``None`` keeps all rows.

    A DataFrame is evaluated eagerly. A small set of store IDs becomes a predicate that is pushed down to the scan.
    Otherwise a join is used, so apply this to cleaned reports, which are not skewed by store.
    """
    if stores is None:
        return df
    if isinstance(stores, DataFrame):
        keys = series_keys(stores)
        selected_series = stores.select(*keys).dropna().distinct()
        stores = [row.store_id for row in selected_series.take(MAX_LISTED_STORES + 1)]
        if len(stores) > MAX_LISTED_STORES or keys != ["store_id"]:
            return df.join(selected_series, keys).select(*df.columns)
    ids = to_sql_literals(map(int, stores))
    return df.filter(f"store_id in ({ids})" if ids else "false")


def nest_non_key_columns(df: DataFrame, name: str) -> DataFrame:
    """Nest all columns except the series keys in a single struct."""
    keys = series_keys(df)
    return df.select(
        *keys,
        F.struct(*(column for column in df.columns if column not in keys)).alias(name),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using salting to avoid skew from hot keys.

    Rows are salted by a hash of ``spread_by``. Each lookup row is replicated only for the salts that occur with
    its key, so rare keys are not replicated unnecessarily.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(LOOKUP_SALT_BUCKETS))
    )
    replicated_lookup = table.join(salted.select(*on, "_salt").distinct(), list(on))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def filter_by_days(
    df: DataFrame, days: DataFrame, how: str, bucket_days: int = 1
) -> DataFrame:
    """Apply a 'left_semi' or 'left_anti' join on series and date, or on date buckets of ``bucket_days`` days.

    ``days`` is evaluated eagerly and encoded as one bitmap per series, so even a large extract can be broadcast to
    avoid shuffling the history in ``df``. Both sides are shuffled only if the bitmaps are too large to broadcast.
    """
    keys = series_keys(df)
    bucket = f"int(floor(unix_date(sale_date) / {bucket_days}))"
    word_index = F.expr(f"shiftright({bucket}, 6)")
    bitmask = F.expr(f"shiftleft(1L, {bucket} & 63)")
    words = (
        days.filter("sale_date is not null")
        .groupBy(*keys, word_index.alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
    )
    bitmaps = words.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_days")
    )
    n_series, n_words = words.agg(F.count_distinct(*keys), F.count("*")).first()
    if n_series * _BYTES_PER_SERIES + n_words * _BYTES_PER_WORD <= MAX_BITMAP_BYTES:
        bitmaps = F.broadcast(bitmaps)
    is_matched = (
        F.coalesce(F.try_element_at("_days", word_index).bitwiseAND(bitmask), F.lit(0))
        != 0
    )
    predicate = {"left_semi": is_matched, "left_anti": ~is_matched}[how]
    return df.join(bitmaps, keys, "left").filter(predicate).select(*df.columns)
