"""Sequence model inputs: channels standardized per series, and sliding windows of consecutive days."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.config import DEFAULTS
from storecast.operators.series import series_window, series_keys

KNOWN_CHANNELS = (
    "promo",
    "promo2",
    "holiday_binary",
    "holiday_a",
    "holiday_b",
    "holiday_c",
    "school_holiday",
    "is_weekend",
    "sin_dow",
    "cos_dow",
    "sin_doy",
    "cos_doy",
)
CHANNELS = (*KNOWN_CHANNELS, "log_sales")
SCALED_CHANNELS = tuple(f"z_{name}" for name in CHANNELS)

# A channel whose standard deviation on the training set is below this is centred but not scaled.
MIN_STDDEV = 1e-9

# Packed windows store their values as little-endian doubles.
PACKED_DTYPE = np.dtype("<f8")


def fit_scalers(df: DataFrame) -> DataFrame:
    """Compute each channel's mean and population standard deviation over the training days of each series."""
    stddevs = F.array(*(F.stddev_pop(name) for name in CHANNELS))
    return (
        df.filter("is_train")
        .groupBy(*series_keys(df))
        .agg(
            F.array(*(F.avg(name) for name in CHANNELS)).alias("means"),
            stddevs.alias("deviations"),
        )
        .withColumn(
            "deviations",
            F.transform(
                "deviations", lambda sd: F.when(sd < MIN_STDDEV, 1.0).otherwise(sd)
            ),
        )
        .withColumn("channels", F.lit(list(CHANNELS)))
    )


def standardize(df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Add the ``SCALED_CHANNELS``, plus the ``target_mean`` and ``target_scale`` needed to invert the sales scaling."""
    keys = series_keys(df)
    means = F.col("means")
    stddevs = F.col("deviations")
    scaled_columns = {
        f"z_{name}": (F.col(name) - means[i]) / stddevs[i]
        for i, name in enumerate(CHANNELS)
    }
    target_stats = {
        "target_mean": F.element_at(means, -1),
        "target_scale": F.element_at(stddevs, -1),
    }
    joined = df.join(scalers.select(*keys, means, stddevs), keys)
    return joined.withColumns({**scaled_columns, **target_stats}).drop(
        "means", "deviations"
    )


def build_window_rows(scaled_df: DataFrame) -> DataFrame:
    """Return each day's ``target`` and its input ``row``: that day's known channels and the previous day's sales.

    The sales channel is lagged to prevent target leakage. The first day of each series is dropped.
    """
    lagged_sales = F.lag("z_log_sales").over(series_window(scaled_df))
    return scaled_df.select(
        *series_keys(scaled_df),
        "sale_date",
        "day_index",
        "stage",
        F.col("z_log_sales").alias("target"),
        F.array(*SCALED_CHANNELS[:-1], lagged_sales).alias("row"),
    ).filter(F.col("day_index") > 0)


def _build_packed_windows(
    rows: DataFrame, passthrough_columns: list[str], lookback: int
) -> DataFrame:
    def pack_series_windows(table: pa.Table) -> pa.Table:
        if table.num_rows < lookback:
            return (
                table.select(passthrough_columns)
                .slice(0, 0)
                .append_column("window", pa.array([], pa.binary()))
            )
        table = table.sort_by("sale_date")
        values = (
            table["row"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(PACKED_DTYPE)
        )
        windows = np.ascontiguousarray(
            sliding_window_view(values, lookback * len(CHANNELS))[:: len(CHANNELS)]
        )
        offsets = np.arange(len(windows) + 1, dtype=np.int32) * windows[0].nbytes
        packed = pa.Array.from_buffers(
            pa.binary(),
            len(windows),
            [None, pa.py_buffer(offsets), pa.py_buffer(windows)],
        )
        return (
            table.select(passthrough_columns)
            .slice(lookback - 1)
            .append_column("window", packed)
        )

    schema = rows.select(
        *passthrough_columns, F.lit(None).cast("binary").alias("window")
    ).schema.toNullable()
    return (
        rows.select(*passthrough_columns, "row")
        .groupBy(*series_keys(rows))
        .applyInArrow(pack_series_windows, schema)
    )


def build_lookback_windows(
    scaled_df: DataFrame, lookback: int = DEFAULTS.lookback, packed: bool = False
) -> DataFrame:
    """Build a ``window`` of ``lookback`` rows, oldest first, for each day with enough history.

    This multiplies the data by ``lookback``, so it is for export only; the models slide over ``build_window_rows`` output.
    A window is an array of rows or, if ``packed``, a binary encoding of its values in row-major order. Spark writes and
    reads arrays element by element, but a binary value as a single block.
    """
    rows = build_window_rows(scaled_df)
    passthrough_columns = [*series_keys(scaled_df), "sale_date", "stage", "target"]
    if packed:
        return _build_packed_windows(rows, passthrough_columns, lookback)
    window = F.collect_list("row").over(
        series_window(rows).rowsBetween(1 - lookback, 0)
    )
    return (
        rows.withColumn("window", window)
        .filter(F.col("day_index") >= lookback)
        .select(*passthrough_columns, "window")
    )


def unpack_windows(packed: pa.Array) -> np.ndarray:
    """Return a NumPy view of packed windows with shape (window, row, channel)."""
    if not len(packed):
        return np.empty((0, 0, len(CHANNELS)))
    fixed = packed.cast(pa.binary(len(packed[0].as_buffer())))
    data_buffer = fixed.buffers()[1].slice(
        fixed.offset * fixed.type.byte_width, len(fixed) * fixed.type.byte_width
    )
    return np.frombuffer(data_buffer, PACKED_DTYPE).reshape(
        len(fixed), -1, len(CHANNELS)
    )
