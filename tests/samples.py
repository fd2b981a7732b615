"""Small test inputs. All stores, values, notes and malformed files here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from storecast.config import NetworkSettings, Settings, TreeSettings
from storecast.operators.cleaning import clean_metadata, clean_reports
from storecast.operators.panel import build_daily_panel
from storecast.sources.raw_tables import TABLE_COLUMNS

MONDAY = date(2024, 1, 1)
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

# A small tuning grid and a small network, for testing job behaviour rather than forecast accuracy.
FAST_SETTINGS = Settings(
    horizons=(7, 14),
    trees=TreeSettings(max_trees=4, rate_grid=(0.1,), depth_grid=(2, 4), folds=2),
    network=NetworkSettings(units=8, max_epochs=12, learning_rate=0.02),
)

WEEKLY_SEASONALITY = (1.2, 1.05, 1.0, 1.0, 1.1, 0.85, 0.8)
PROMO_FACTOR = 1.25
REGULAR_STORES = (1, 2, 3, 4, 5, 6)
(
    CONSTANT_STORE,
    IDLE_STORE,
    BARELY_READY_STORE,
    SHORT_STORE,
    UNLISTED_STORE,
    SILENT_STORE,
) = range(7, 13)
READY_STORES = (*REGULAR_STORES, CONSTANT_STORE, IDLE_STORE, BARELY_READY_STORE)

SALES_HEADER = "Store,Date,Sales,Open,Promo,StateHoliday,SchoolHoliday"

EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        " 7 ",
        "\t8\n",
        "+5",
        "-3.7",
        "12.9",
        "5.",
        ".5",
        "512e0",
        "1E2",
        "-0",
        "007",
        "999999999.5",
    ),
    *(
        "1e9",
        "1e400",
        "NaN",
        "inf",
        "80,50",
        "512d",
        "0x10",
        "1_0",
        "yes",
        ".",
        "1 2",
        "\x017",
        "7\xa0",
        "7\x85",
        "٧",
    ),
)
EDGE_CASE_DATES = (
    None,
    "",
    " ",
    "2025-02-29",
    "9999-12-31",
    "1677-12-31",
    "2024-1-5",
    "2024-01-05T00",
    "2024",
    "5.1.2024",
)
EDGE_CASE_NOTES = (
    "",
    " padded ",
    'a "quote", a comma',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    '"',
    "für 売上 🙂",
    "#1",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(1)


def to_arrow(table: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the raw table's schema. Missing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every raw table to the folder as Parquet. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        pq.write_table(
            to_arrow(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_report(
    store_id: int | None, offset: int, sales: object = 100, **overrides: object
) -> dict:
    """Build a raw report dated and received ``offset`` days after ``MONDAY``."""
    return {
        "report_id": next(_ids),
        "store_id": store_id,
        "sale_date": day(offset).isoformat(),
        "sales_amount": None if sales is None else str(sales),
        "customers": "10",
        "is_open": "1",
        "promo": "0",
        "state_holiday": "0",
        "school_holiday": "0",
        "received_at": NOON + timedelta(offset),
    } | overrides


def make_store(store_id: int | None, **attributes: object) -> dict:
    return {
        "row_id": next(_ids),
        "store_id": store_id,
        "store_type": "a",
        "assortment": "a",
    } | attributes


def make_upload(train_csv: str, store_csv: str | None = None) -> dict:
    upload_id = next(_ids)
    created_at = NOON + timedelta(hours=5 * (upload_id % 12))
    files = {
        "train_filename": "../sales.csv",
        "train_csv": train_csv,
        "store_csv": store_csv,
    }
    return {"upload_id": upload_id, "created_at": created_at, **files}


def make_request(
    store_id: int | None,
    horizon: int | None = None,
    model: str | None = None,
    promo: str | None = None,
) -> dict:
    options = {"horizon": horizon, "model_name": model, "promo_mode": promo}
    return {
        "request_id": next(_ids),
        "requested_at": NOON,
        "store_id": store_id,
        **options,
    }


def retrain_job(store_id: int | None, minute: int = 0) -> dict:
    return {
        "job_id": next(_ids),
        "requested_at": NOON + timedelta(minutes=minute),
        "store_id": store_id,
    }


def make_panel_df(
    spark: SparkSession, sales: Sequence[int], first_offset: int = 0
) -> DataFrame:
    """Build a single-store panel from the given daily sales."""
    reports = (
        make_report(1, first_offset + offset, value)
        for offset, value in enumerate(sales)
    )
    return build_daily_panel(clean_reports(make_raw_df(spark, "store_days", reports)))


def make_stores_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_metadata(make_raw_df(spark, "store_meta", rows))


def make_synthetic_days(store_id: int, n_days: int) -> list[tuple[int, int]]:
    """Generate daily (sales, promo) pairs with ``WEEKLY_SEASONALITY``, ``PROMO_FACTOR`` on random days and 3% noise."""
    rng = np.random.default_rng(store_id)
    days = []
    for offset in range(n_days):
        promo = int(rng.random() < 0.4)
        level = 1000 * store_id * WEEKLY_SEASONALITY[offset % 7] * PROMO_FACTOR**promo
        days.append((round(level * np.exp(rng.normal(0, 0.03))), promo))
    return days


def make_sales_csv(n_days: int, *store_ids: int, scale: int = 1) -> str:
    """Build the CSV text of an upload with synthetic daily sales."""
    lines = (
        f"{store_id},{day(offset)},{sales * scale},1,{promo},0,0"
        for store_id in store_ids
        for offset, (sales, promo) in enumerate(make_synthetic_days(store_id, n_days))
    )
    return "\n".join([SALES_HEADER, *lines])


def make_synthetic_tables() -> dict[str, list[dict]]:
    def make_store_reports(store_id: int, n_days: int) -> list[dict]:
        days = enumerate(make_synthetic_days(store_id, n_days))
        return [
            make_report(store_id, offset, sales, promo=str(promo))
            for offset, (sales, promo) in days
        ]

    lengths = {store_id: 280 + 10 * store_id for store_id in REGULAR_STORES}
    lengths |= {BARELY_READY_STORE: 60, SHORT_STORE: 59, UNLISTED_STORE: 100}
    store_days = [
        row
        for store_id, n_days in lengths.items()
        for row in make_store_reports(store_id, n_days)
    ]
    store_days += [make_report(CONSTANT_STORE, offset, 500) for offset in range(100)]
    store_days += [
        make_report(IDLE_STORE, 0, 0),
        make_report(IDLE_STORE, 89, 0),
        make_report(None, 3),
        make_report(1, 3, sale_date="soon"),
    ]
    ids_with_metadata = (*READY_STORES, SHORT_STORE, SILENT_STORE)
    return {
        "store_days": store_days,
        "store_meta": [make_store(store_id) for store_id in ids_with_metadata],
    }


def _make_dirty_reports(
    rng: random.Random, store_id: int, offsets: Iterable[int]
) -> list[dict]:
    """Generate reports with missing days, malformed values, corrections with tied timestamps and duplicate rows."""
    rows = []
    for offset in offsets:
        for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 1, 1, 2, 3))):
            defaults = {
                "sales_amount": str(rng.randrange(500, 1500)),
                "customers": str(rng.randrange(100)),
                **{
                    flag: rng.choice("0011112")
                    for flag in ("is_open", "promo", "school_holiday")
                },
            }
            fields = {
                name: rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.1 else v
                for name, v in defaults.items()
            }
            fields["state_holiday"] = rng.choice(
                ["0"] * 30 + ["a", " b ", "c", "A", "", None, "x"]
            )
            fields["note"] = rng.choice((None,) * 40 + EDGE_CASE_NOTES)
            fields["sale_date"] = rng.choice(["{}"] * 20 + [" {} ", "{}\r\n"]).format(
                day(offset)
            )
            fields["received_at"] = NOON + timedelta(
                offset, hours=rng.choice((0, 0, 11, 12, 300))
            )
            rows += [make_report(store_id, offset, **fields)] * rng.choice(
                (1, 1, 1, 1, 2)
            )
    return rows


def _make_edge_case_stores() -> list[dict]:
    def promo2_fields(year: int | None, week: int, months: str | None) -> dict:
        return {
            "promo2_enrolled": 1,
            "promo2_since_year": year,
            "promo2_since_week": week,
            "promo2_months": months,
        }

    def competition_fields(distance: float, year: int | None, month: int) -> dict:
        return {
            "competition_distance": distance,
            "competition_since_year": year,
            "competition_since_month": month,
        }

    return [
        make_store(
            1,
            **promo2_fields(2020, 53, "Jan,Apr,Jul,Oct"),
            **competition_fields(540.0, 2024, 2),
        ),
        make_store(1, store_type="d"),
        make_store(
            2,
            store_type="",
            **promo2_fields(2024, 9, " jan, FEB ,March,,Mai,Sept"),
            **competition_fields(float("nan"), 0, 5),
        ),
        make_store(
            3,
            store_type=" A",
            **promo2_fields(2031, 1, "Jan"),
            **competition_fields(-1.0, 2010, 13),
        ),
        make_store(4, store_type=None, assortment=None),
        make_store(
            5,
            assortment="c",
            **promo2_fields(2023, 54, "Feb"),
            **competition_fields(float("inf"), 2030, 1),
        ),
        make_store(-7, **promo2_fields(2022, 1, None)),
        make_store(99, **promo2_fields(2023, 1, "Dec,Dec")),
        make_store(None),
        *(
            make_store(store_id, store_type="b")
            for store_id in (50, 101, 102, 108, 109, 114, 130, 159, 160)
        ),
    ]


def _make_edge_case_uploads() -> list[dict]:
    line = "1,2024-01-01,10,1,0,0,0"
    bom = "\N{BYTE ORDER MARK}"
    return [
        make_upload(""),
        make_upload(f"{bom}\r\n\n", "Branch\n1"),
        make_upload(" \n"),
        make_upload(SALES_HEADER),
        make_upload(f"{SALES_HEADER}\n", "Store\n4\n"),
        make_upload(SALES_HEADER.replace(",", ";") + "\n1;2024-01-01;10;1;0;0;0"),
        make_upload("Store,Date,Sales\n1,2024-01-01,10", "Branch\n1"),
        make_upload("Store,Date,Sales,Promo\n1,2024-01-01,10,0", ""),
        make_upload(f"{SALES_HEADER}\n{line}\nx,2024-01-02,1,1,0,0,0"),
        make_upload(f"{SALES_HEADER}\n{line}\n1,2024-02-30,1,1,0,0,0"),
        make_upload(f"{SALES_HEADER}\n{line}\n \n"),
        make_upload(
            f"{bom}\n{SALES_HEADER}\r\n\r\n{line}\r\n1.9, 2024-01-01 ,-12.7,yes\r\n{line},surplus\r",
            "\n",
        ),
        make_upload(
            '"sales", store ,SALES,"Da""te","Date",open,Promo,Promo,stateholiday,SCHOOLHOLIDAY,customers,"a,b"\n'
            '1,"2","80,50",x,"2024-01-03",1,1,0," a ",1,5,"say ""hi"", twice"\n'
            '1,3e0,7,5" disk,2024-01-04,1,"",1,A,,5',
            f"{bom} STORE ,StoreType,PromoInterval,Promo2,CompetitionDistance,assortment\r\n"
            '2, b ,"Jan,Apr",1.9,12.5,c\r\n2,c,,0,1\r\nx,d\r\n8,"",,NaN\r\n',
        ),
        make_upload(
            f"Customers,{SALES_HEADER},Customers\n3,{line},4",
            "Store,Promo2SinceWeek,Promo2SinceYear\n1,99,-4.5",
        ),
        make_upload(make_sales_csv(1500, 1, 2, 1)),
        make_upload(make_sales_csv(1500, 1, 2) + "\n1,never,1,1,0,0,0"),
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    history = [
        row
        for store_id in (1, 2, 6, -7)
        for row in _make_dirty_reports(rng, store_id, range(-20, 150))
    ]
    history += [make_report(3, offset, 500) for offset in range(90)]
    history += [make_report(4, offset, 0) for offset in (0, 1, 75)]
    history += _make_dirty_reports(rng, 5, [*range(10), *range(200, 215)])
    history += [
        make_report(1, 40, sales, received_at=NOON + timedelta(40, sales))
        for sales in range(900)
    ]
    for n_days in (1, 2, 3, 7, 8, 9, 10, 13, 14, 29, 30, 59, 60, 80, 81):
        history += [
            make_report(100 + n_days, t, rng.randrange(-5, 90), promo=str(t % 2))
            for t in range(n_days)
        ]
    history += [
        make_report(None, 5),
        *(
            make_report(store_id, 5, sale_date=text)
            for store_id in (1, 77)
            for text in EDGE_CASE_DATES
        ),
    ]
    updates = [
        *history[-30:],
        history[200] | {"sales_amount": "1"},
        *_make_dirty_reports(
            rng, 1, [*range(-40, -35), *range(60, 64), *range(145, 185)]
        ),
        *_make_dirty_reports(rng, 2, range(160, 170)),
        *_make_dirty_reports(rng, 6, range(150, 160)),
        *_make_dirty_reports(rng, 50, range(150, 180)),
        make_report(3, 10, 1, received_at=NOON),
        make_report(3, 90, 500),
        make_report(3, 91, 499),
        make_report(4, 30, 70, received_at=NOON),
    ]
    rng.shuffle(history)
    horizons = (None, 6, 7, 30, 365, 366)
    promo_modes = (None, "none", "full", "None")
    requests = [
        make_request(store_id, rng.choice(horizons), model, rng.choice(promo_modes))
        for store_id in (1, 1, 2, 3, 4, 6, 99, 159, 160, 12345, None)
        for model in (None, "", "best", "gbt", "GBT")
    ]
    return {
        "store_days": history,
        "store_day_updates": updates,
        "store_meta": _make_edge_case_stores(),
        "uploads": _make_edge_case_uploads(),
        "forecast_requests": requests + requests[:5],
        "retrain_requests": [
            retrain_job(store_id)
            for store_id in (1, 1, 4, 6, 50, 99, 101, 159, 12345, None)
        ],
    }
