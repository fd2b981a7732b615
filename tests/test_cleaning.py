"""Tests for value parsing, report deduplication, gap filling and readiness checks."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storecast.functions.cells import ASCII_SPACE
from storecast.operators import series
from storecast.operators.cleaning import clean_reports, get_invalid_reports
from storecast.operators.panel import build_daily_panel
from tests import samples
from tests.samples import (
    NOON,
    day,
    make_raw_df,
    make_report,
    make_store,
    make_stores_df,
)


def make_cleaned_df(spark, *rows):
    return clean_reports(make_raw_df(spark, "store_days", rows))


def reference_parse_number(text: str | None) -> int:
    stripped = (text or "").strip(ASCII_SPACE)
    try:
        value = (
            Decimal(stripped) if set(stripped) <= set("0123456789+-.eE") else Decimal(0)
        )
    except InvalidOperation:
        return 0
    return int(value) if 1 <= value.copy_abs() < 10**9 else 0


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    texts=st.lists(
        st.text("0123456789+-.eE \td", max_size=7), min_size=200, max_size=300
    )
)
def test_number_parsing_matches_decimal_reference(spark, texts):
    texts = [*texts, *samples.EDGE_CASE_NUMBERS]
    df = make_cleaned_df(
        spark, *(make_report(1, offset, text) for offset, text in enumerate(texts))
    ).orderBy("sale_date")
    assert [row.sales for row in df.collect()] == [
        reference_parse_number(text) for text in texts
    ]


def test_holiday_codes_are_trimmed_and_case_sensitive(spark):
    codes = {" a ": "a", "A": "0", "0.0": "0", "c": "c", None: "0"}
    df = make_cleaned_df(
        spark,
        *(
            make_report(1, offset, state_holiday=code)
            for offset, code in enumerate(codes)
        ),
    )
    assert [row.state_holiday for row in df.orderBy("sale_date").collect()] == list(
        codes.values()
    )


def test_deduplication_keeps_latest_report_and_breaks_ties_by_highest_id(spark):
    later = NOON + timedelta(seconds=1)
    df = make_cleaned_df(
        spark,
        make_report(1, 0, 1, report_id=9),
        make_report(1, 0, 2, report_id=2, received_at=later),
        make_report(
            1, 0, None, report_id=3, received_at=later, sale_date=" 2024-01-01"
        ),
    )
    assert df.select("report_id", "sales").collect() == [(3, 0)]


def test_invalid_reports_are_deduplicated_and_tagged_with_reason(spark):
    rows = [
        make_report(None, 0, sale_date=None),
        make_report(1, 0, sale_date=" "),
        make_report(1, 0, sale_date="2262-01-01"),
    ]
    invalid_df = get_invalid_reports(
        make_raw_df(spark, "store_days", [*rows, *rows, make_report(1, 0)])
    ).orderBy("report_id")
    assert [row.reason for row in invalid_df.collect()] == [
        "missing_store",
        "missing_date",
        "unreadable_date",
    ]


def test_panel_fills_gaps_as_closed_days_and_forward_fills_notes_per_store(spark):
    reports_df = make_cleaned_df(
        spark,
        make_report(1, 0, 10, note="x"),
        make_report(1, 3, -40, note="y"),
        make_report(2, 4, 5, note=""),
    )
    panel_df = build_daily_panel(reports_df).orderBy("store_id", "sale_date")
    assert panel_df.select(
        "store_id", "sale_date", "day_index", "is_gap", "sales", "is_open", "note"
    ).collect() == [
        (1, day(0), 0, False, 10, 1, "x"),
        (1, day(1), 1, True, 0, 0, "x"),
        (1, day(2), 2, True, 0, 0, "x"),
        (1, day(3), 3, False, -40, 1, "y"),
        (2, day(4), 0, False, 5, 1, None),
    ]
    assert panel_df.collect()[3].log_sales == 0


def test_gap_filling_is_idempotent(awkward):
    panel_df = awkward.panel().drop("is_gap")
    assert build_daily_panel(panel_df).drop("is_gap").exceptAll(panel_df).isEmpty()


def test_panel_does_not_depend_on_row_order_or_partitions(awkward):
    shuffled_df = awkward.read("store_days").repartition(7, "sales_amount")
    assert (
        build_daily_panel(clean_reports(shuffled_df))
        .exceptAll(awkward.panel())
        .isEmpty()
    )


def test_store_deduplication_keeps_first_row_without_coalescing_nulls(spark):
    stores_df = make_stores_df(
        spark,
        make_store(1, store_type="", competition_since_month=13),
        make_store(1, competition_since_month=2),
    )
    assert stores_df.select(
        "store_type", "competition_since_month", "n_rows"
    ).collect() == [(None, None, 2)]


def test_readiness_status_reports_why_store_is_not_ready(planted):
    assert dict(planted.readiness().select("store_id", "status").collect()) == {
        **dict.fromkeys(samples.READY_STORES, "ready"),
        samples.SHORT_STORE: "too_short",
        samples.UNLISTED_STORE: "no_metadata",
        samples.SILENT_STORE: "no_reports",
    }


def test_select_stores_returns_same_rows_via_filter_and_join(
    spark, planted, monkeypatch
):
    requests_df = make_raw_df(
        spark, "retrain_requests", map(samples.retrain_job, (1, 1, 2, None, 404))
    )
    filtered_df = series.select_stores(planted.reports(), requests_df)
    monkeypatch.setattr(series, "MAX_LISTED_STORES", 2)
    joined_df = series.select_stores(planted.reports(), requests_df)
    assert sorted(filtered_df.collect()) == sorted(joined_df.collect())
    assert {row.store_id for row in joined_df.collect()} == {1, 2}
    assert series.select_stores(planted.reports(), []).isEmpty()
