"""Factories for synthetic raw rows that are valid unless a test overrides the defaults."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farehouse.models.registry import INPUTS

NOON = datetime(2026, 3, 2, 12)
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_load_seq = count(1)


def at(**offset):
    return NOON + timedelta(**offset)


def write_source(source_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append a Parquet file to each given raw table, and create any other missing tables empty."""
    assert set(tables) <= set(INPUTS)
    for name, table in INPUTS.items():
        table_dir = source_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            fields = [field.split(" ") for field in table.schema.split(", ")]
            columns = {
                column: _to_arrow_array(
                    [row[column] for row in tables.get(name, [])], sql_type
                )
                for column, sql_type in fields
            }
            # Spark ignores underscore-prefixed files, so a running stream never reads a partial file.
            pq.write_table(pa.table(columns), table_dir / "_arriving")
            (table_dir / "_arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(source_dir)


def _to_arrow_array(values, sql_type):
    if sql_type in ARROW_TYPES:
        return pa.array(values, ARROW_TYPES[sql_type])
    decimals = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(decimals, pa.decimal128(*map(int, re.findall(r"\d+", sql_type))))


def _make_raw_row(changes, **row):
    row |= {"load_seq": next(_load_seq), "synced_at": at(hours=1)}
    assert set(changes) <= set(row)
    return row | changes


def city(city_id, **changes):
    return _make_raw_row(
        changes,
        city_id=city_id,
        city_name="Northby",
        country="Examplia",
        launch_date=date(2025, 1, 1),
    )


def driver(driver_id, **changes):
    return _make_raw_row(
        changes,
        driver_id=driver_id,
        city_id=1,
        onboarding_date=date(2025, 6, 1),
        driver_status="active",
        vehicle_id="V1",
        rating=4.5,
        created_at=at(days=-30),
        updated_at=at(days=-30),
    )


def rider(rider_id, **changes):
    return _make_raw_row(
        changes,
        rider_id=rider_id,
        signup_date=date(2026, 1, 15),
        country="Examplia",
        referral_code=None,
        created_at=at(days=-30),
    )


def trip(trip_id, **changes):
    return _make_raw_row(
        changes,
        trip_id=trip_id,
        rider_id=1,
        driver_id=1,
        city_id=1,
        vehicle_id="V1",
        requested_at=NOON,
        pickup_at=at(minutes=5),
        dropoff_at=at(minutes=25),
        status="completed",
        estimated_fare=18,
        actual_fare=20,
        surge_multiplier=1,
        payment_method="card",
        is_corporate=False,
        created_at=NOON,
        updated_at=at(minutes=25),
    )


def payment(payment_id, trip_id, **changes):
    return _make_raw_row(
        changes,
        payment_id=payment_id,
        trip_id=trip_id,
        payment_status="success",
        payment_provider="stripe",
        amount=20,
        fee=1,
        currency="GBP",
        created_at=at(minutes=26),
    )


def event(event_id, status="online", **changes):
    return _make_raw_row(
        changes, event_id=event_id, driver_id=1, status=status, event_timestamp=NOON
    )


def shift(event_id, start_hour, end_hour):
    """Return an online event and an offline event with consecutive IDs."""
    online_event = event(event_id, event_timestamp=at(hours=start_hour))
    return online_event, event(
        event_id + 1, "offline", event_timestamp=at(hours=end_hour)
    )


def landing_record(payload, source_table="trips", **changes):
    return _make_raw_row(changes, source_table=source_table, payload=payload)


def make_clean_tables() -> dict[str, list[dict]]:
    """Return a small dataset that passes every data quality check."""
    return {
        "cities_raw": [city(1)],
        "drivers_raw": [driver(1), driver(2)],
        "riders_raw": [rider(1), rider(2)],
        "trips_raw": [trip(1), trip(2, driver_id=2), trip(3, status="cancelled")],
        "payments_raw": [payment(1, 1), payment(2, 2, amount=30)],
        "driver_status_events_raw": [
            event(1),
            event(2, "offline", event_timestamp=at(hours=1)),
        ],
    }
