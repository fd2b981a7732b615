"""Shared DataFrame utilities for cleaning text, avoiding column name collisions and staging intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.runtime import Stage, temporary_tables

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in range(len(existing_names) + 1)
        if (name := f"_work_{n}") not in existing_names
    )


@contextmanager
def staged(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to shared temporary storage and reads it back.

    Staged results survive executor loss, so their shuffle files are cleaned up immediately and local disks only need
    space for the largest step. The temporary tables are removed on exit.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with temporary_tables(spark, purpose) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)
