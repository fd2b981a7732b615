"""Tests for loading datasets from CSV files."""

from __future__ import annotations

import csv
import gzip

import pytest

from storecast.operators.cleaning import clean_reports, get_invalid_reports
from storecast.plans.preparation import load_dataset, quarantine_invalid_reports
from tests.compare import assert_same_rows
from tests.samples import SALES_HEADER, day


def write_csv(path, rows, columns, headers=None, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(headers or columns)
        writer.writerows([row[name] for name in columns] for row in rows)


def test_csv_files_with_different_column_orders_match_parquet(
    awkward, workspace, tmp_path
):
    raw_df = awkward.read("store_days")
    metadata_df = awkward.read("store_meta")
    reports = raw_df.toArrow().to_pylist()
    columns = raw_df.columns
    folder = tmp_path / "data set"
    write_csv(
        folder / "store_days.csv" / "a.csv", reports[:900], columns, line_end="\r\n"
    )
    write_csv(folder / "store_days.csv" / "b.csv", reports[900:1500], columns[::-1])
    write_csv(
        folder / "store_days.csv" / "c.csv",
        reports[1500:],
        columns,
        [f" {name.upper()}" for name in columns],
    )
    (folder / "store_days.csv" / "d.csv").touch()
    write_csv(
        folder / "store_meta.csv",
        metadata_df.toArrow().to_pylist(),
        sorted(metadata_df.columns),
    )
    for _ in range(2):
        load_dataset(str(folder), workspace)
    assert_same_rows(
        workspace.table("facts").read().toArrow(), awkward.reports().toArrow()
    )
    assert_same_rows(
        workspace.table("stores").read().toArrow(), awkward.stores().toArrow()
    )
    assert (
        workspace.table("quarantine").read().count()
        == get_invalid_reports(raw_df).count()
    )


def test_plain_csv_keeps_last_duplicate_and_defaults_missing_attributes(
    workspace, tmp_path
):
    lines = [
        "1,2024-01-01,5,1,0,0,0",
        "1,2024-01-01,7.9,1,1, a,0",
        "2.0,2024-01-02,x",
        "?,2024-01-02",
    ]
    (tmp_path / "train.csv").write_text(
        "\r\n".join([SALES_HEADER.lower(), *lines]), encoding="utf-8-sig"
    )
    facts_df, stores_df = load_dataset(str(tmp_path), workspace)
    assert sorted(
        facts_df.select(
            "store_id", "sale_date", "sales", "customers", "state_holiday"
        ).collect()
    ) == [
        (1, day(0), 7, 0, "a"),
        (2, day(1), 0, 0, "0"),
    ]
    attributes = "store_id", "store_type", "competition_distance", "promo2_since_year"
    assert sorted(stores_df.select(*attributes).collect()) == [
        (1, "a", 10000, None),
        (2, "a", 10000, None),
    ]

    (tmp_path / "store.csv").write_text("STORE,StoreType,Promo2SinceYear\n1,,2013.0\n")
    assert load_dataset(str(tmp_path), workspace)[1].select(*attributes).collect() == [
        (1, None, 10000, 2013)
    ]


def test_missing_dataset_raises_file_not_found(workspace, tmp_path):
    with pytest.raises(FileNotFoundError, match="train.csv"):
        load_dataset(str(tmp_path), workspace)
