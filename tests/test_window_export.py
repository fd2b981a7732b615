"""Tests that packed window exports contain the same values as nested-array exports."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from storecast.config import DEFAULTS
from storecast.operators.splits import select_ready_days
from storecast.operators.windows import unpack_windows
from storecast.plans.preparation import export_windows


@pytest.mark.parametrize("lookback", [30, 70])
def test_packed_windows_round_trip_even_with_series_shorter_than_lookback(
    planted, workspace, lookback
):
    stores_df = planted.stores()
    settings = replace(DEFAULTS, lookback=lookback)
    days_df = select_ready_days(planted.panel(), stores_df)
    exported_dfs = (
        export_windows(days_df, stores_df, workspace, settings, packed)
        for packed in (False, True)
    )
    unpacked, packed = (
        df.orderBy("store_id", "sale_date").toArrow() for df in exported_dfs
    )
    assert packed.num_rows > 0
    assert (
        packed.drop_columns("window").to_pylist()
        == unpacked.drop_columns("window").to_pylist()
    )
    packed_windows = packed["window"].combine_chunks()
    expected = np.array(unpacked["window"].to_pylist())
    np.testing.assert_array_equal(unpack_windows(packed_windows), expected)
    np.testing.assert_array_equal(unpack_windows(packed_windows[5:9]), expected[5:9])
