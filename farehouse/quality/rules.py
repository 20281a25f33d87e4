"""Data quality rules for each table, and the blocking checks enforced by each layer's gate."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.rides import (
    is_completed,
    is_successful_payment,
    trip_duration_minutes,
)
from farehouse.models.registry import Tables
from farehouse.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    QueryRule,
    Relationship,
    RowRule,
    Unique,
)
from farehouse.sources.raw import (
    CITIES,
    DRIVERS,
    PAYMENTS,
    RAW_TABLES,
    RIDERS,
    STATUS_EVENTS,
    TRIPS,
    RawTable,
)

# All other source columns are required.
OPTIONAL_COLUMNS = ("referral_code", "surge_multiplier")

# Allowed values, by table and column.
ACCEPTED_VALUES = {
    DRIVERS: {"driver_status": ("active", "suspended", "inactive")},
    TRIPS: {
        "status": ("completed", "cancelled", "no_show"),
        "payment_method": ("card", "wallet", "cash"),
    },
    PAYMENTS: {
        "payment_status": ("success", "failed"),
        "payment_provider": ("stripe", "paypal"),
    },
    STATUS_EVENTS: {"status": ("online", "offline")},
}

# Each foreign key column has the same name as its parent table's key.
PARENT_TABLES = {
    TRIPS: (RIDERS, DRIVERS, CITIES),
    PAYMENTS: (TRIPS,),
    STATUS_EVENTS: (DRIVERS,),
}

# Each foreign key in the fact table has the same name as its dimension's key.
DIMENSION_KEYS = {
    "dim_drivers": "driver_id",
    "dim_riders": "rider_id",
    "dim_cities": "city_id",
}


def _build_column_checks(get_table_name: Callable[[RawTable], str]) -> Iterator[Check]:
    for table in RAW_TABLES:
        name = get_table_name(table)
        yield Unique(name, table.key)
        for column in table.columns:
            if column not in OPTIONAL_COLUMNS:
                yield NotNull(name, column)
        for column, values in ACCEPTED_VALUES.get(table, {}).items():
            yield AcceptedValues(name, column, values)
        for parent in PARENT_TABLES.get(table, ()):
            yield Relationship(name, parent.key, get_table_name(parent), parent.key)


def _build_mart_checks() -> Iterator[Check]:
    for mart, key in {"facts_trips": "trip_id", **DIMENSION_KEYS}.items():
        yield Unique(mart, key)
        yield NotNull(mart, key)
    for dimension, key in DIMENSION_KEYS.items():
        yield Relationship("facts_trips", key, dimension, key)


def _find_unpaid_trips(tables: Tables) -> DataFrame:
    """Return completed trips with no successful payment, whether failed or never attempted."""
    paid_trip_ids = (
        tables["stg_payments"]
        .filter(is_successful_payment())
        .select("trip_id")
        .distinct()
    )
    return (
        tables["stg_trips"]
        .filter(is_completed())
        .join(paid_trip_ids, "trip_id", "anti")
    )


HAS_PAYMENT = QueryRule("stg_trips", "trip_id", "has_payment", _find_unpaid_trips)
POSITIVE_DURATION = RowRule(
    "stg_trips",
    "trip_id",
    "positive_duration",
    broken_when=lambda: is_completed() & (trip_duration_minutes() <= 0),
)
NO_NEGATIVE_REVENUE = RowRule(
    "int_trips_enriched",
    "net_revenue",
    "no_negative_revenue",
    broken_when=lambda: F.col("net_revenue") < 0,
)

SOURCE_CHECKS = tuple(_build_column_checks(lambda table: table.name))
STAGING_CHECKS = (
    *_build_column_checks(lambda table: table.staged_name),
    HAS_PAYMENT,
    POSITIVE_DURATION,
)
MART_CHECKS = tuple(_build_mart_checks())
BLOCKING_CHECKS_BY_LAYER = {
    "staging": STAGING_CHECKS,
    "intermediate": (NO_NEGATIVE_REVENUE,),
}


def get_staging_checks(table: RawTable, *check_types: type[Check]) -> list[Check]:
    """Return a staged table's checks of the given types, such as ``NotNull``."""
    table_checks = (
        check for check in STAGING_CHECKS if check.table == table.staged_name
    )
    return [check for check in table_checks if isinstance(check, check_types)]
