"""Definitions and schemas of the append-only raw tables written by the loader.

The loader never updates, validates or deletes rows. It adds ``load_seq`` and the sync timestamp
``synced_at`` to each row. A retried write duplicates the whole row, including its ``load_seq``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.times import timestamp

LOADER_COLUMNS = {"load_seq": "BIGINT", "synced_at": "TIMESTAMP_NTZ"}


@dataclass(frozen=True, eq=False)
class RawTable:
    """An input table stored as the Parquet file or folder ``<name>.parquet`` in a source folder."""

    name: str
    columns: Mapping[str, str]
    time_column: str = "created_at"

    @property
    def key(self) -> str:
        """The business key column. It is logically unique, but the loader can write duplicates."""
        return next(iter(self.columns))

    @property
    def staging_order(self) -> tuple[str, str]:
        """The deduplication sort order. Staging keeps the first row per key, with nulls first."""
        return self.time_column, "load_seq"

    @property
    def staged_name(self) -> str:
        """The name of the staging model that is built from this table."""
        return "stg_" + self.name.removesuffix("_raw")

    @property
    def schema(self) -> str:
        """The DDL schema, including both source columns and loader metadata columns."""
        fields = {**self.columns, **LOADER_COLUMNS}
        return ", ".join(
            f"{column} {data_type}" for column, data_type in fields.items()
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read all rows loaded so far."""
        return spark.read.schema(self.schema).parquet(f"{folder}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None
    ) -> DataFrame:
        """Stream the table's files as they arrive, oldest first."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches one.
        return reader.parquet(f"{folder}/{{{self.name}.parquet}}")


CITIES = RawTable(
    "cities_raw",
    {
        "city_id": "BIGINT",
        "city_name": "STRING",
        "country": "STRING",
        "launch_date": "DATE",
    },
    time_column="launch_date",
)
DRIVERS = RawTable(
    "drivers_raw",
    {
        "driver_id": "BIGINT",
        "city_id": "BIGINT",
        "onboarding_date": "DATE",
        "driver_status": "STRING",
        "vehicle_id": "STRING",
        "rating": "DECIMAL(3,2)",
        "created_at": "TIMESTAMP_NTZ",
        "updated_at": "TIMESTAMP_NTZ",
    },
)
RIDERS = RawTable(
    "riders_raw",
    {
        "rider_id": "BIGINT",
        "signup_date": "DATE",
        "country": "STRING",
        "referral_code": "STRING",
        "created_at": "TIMESTAMP_NTZ",
    },
)
TRIPS = RawTable(
    "trips_raw",
    {
        "trip_id": "BIGINT",
        "rider_id": "BIGINT",
        "driver_id": "BIGINT",
        "city_id": "BIGINT",
        "vehicle_id": "STRING",
        "requested_at": "TIMESTAMP_NTZ",
        "pickup_at": "TIMESTAMP_NTZ",
        "dropoff_at": "TIMESTAMP_NTZ",
        "status": "STRING",
        "estimated_fare": "DECIMAL(12,2)",
        "actual_fare": "DECIMAL(12,2)",
        "surge_multiplier": "DECIMAL(6,2)",
        "payment_method": "STRING",
        "is_corporate": "BOOLEAN",
        "created_at": "TIMESTAMP_NTZ",
        "updated_at": "TIMESTAMP_NTZ",
    },
)
PAYMENTS = RawTable(
    "payments_raw",
    {
        "payment_id": "BIGINT",
        "trip_id": "BIGINT",
        "payment_status": "STRING",
        "payment_provider": "STRING",
        "amount": "DECIMAL(12,2)",
        "fee": "DECIMAL(12,2)",
        "currency": "STRING",
        "created_at": "TIMESTAMP_NTZ",
    },
)
STATUS_EVENTS = RawTable(
    "driver_status_events_raw",
    {
        "event_id": "BIGINT",
        "driver_id": "BIGINT",
        "status": "STRING",
        "event_timestamp": "TIMESTAMP_NTZ",
    },
    time_column="event_timestamp",
)
RAW_TABLES = (CITIES, DRIVERS, RIDERS, TRIPS, PAYMENTS, STATUS_EVENTS)

# Landing table for trips and payments, with one untyped JSON payload per record.
LANDING = RawTable(
    "landing_records",
    {"source_table": "STRING", "payload": "STRING"},
    time_column="synced_at",
)


def is_visible_at(cutoff: datetime | None) -> Column:
    """Return a predicate matching rows synced at or before ``cutoff``, or all rows if it is None."""
    return F.lit(True) if cutoff is None else F.col("synced_at") <= timestamp(cutoff)
