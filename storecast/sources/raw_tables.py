"""Schemas and readers for the retail chain's raw tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_PER_CORE = 256 << 20

REPORT_COLUMNS = {
    "report_id": "bigint",
    "store_id": "bigint",
    "sale_date": "string",
    "day_of_week": "string",
    "sales_amount": "string",
    "customers": "string",
    "is_open": "string",
    "promo": "string",
    "state_holiday": "string",
    "school_holiday": "string",
    "note": "string",
    "received_at": "timestamp",
}
STORE_COLUMNS = {
    "row_id": "bigint",
    "store_id": "bigint",
    "store_type": "string",
    "assortment": "string",
    "competition_distance": "double",
    "competition_since_month": "int",
    "competition_since_year": "int",
    "promo2_enrolled": "int",
    "promo2_since_week": "int",
    "promo2_since_year": "int",
    "promo2_months": "string",
}
TABLE_COLUMNS = {
    "store_days": REPORT_COLUMNS,
    "store_day_updates": REPORT_COLUMNS,
    "store_meta": STORE_COLUMNS,
    "uploads": {
        "upload_id": "bigint",
        "created_at": "timestamp",
        "train_filename": "string",
        "train_csv": "string",
        "store_filename": "string",
        "store_csv": "string",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "store_id": "bigint",
        "horizon": "int",
        "model_name": "string",
        "promo_mode": "string",
    },
    "retrain_requests": {
        "job_id": "bigint",
        "requested_at": "timestamp",
        "store_id": "bigint",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a raw table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table].items()
    )


@dataclass(frozen=True)
class RawTables:
    """Batch and streaming reader for a folder of raw tables."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(get_schema_ddl(table)).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files and processes any backlog in bounded micro-batches."""
        max_bytes = (
            max_bytes_per_batch
            or BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(get_schema_ddl(table)).option(
            "maxBytesPerTrigger", max_bytes
        )
        # The file source requires a directory or a glob. The braces make the path a glob, so a single file works too.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
