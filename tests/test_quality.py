"""A violation injected into clean tables fails exactly the expected data quality checks."""

import pytest

from farehouse.models.registry import Tables
from farehouse.quality.checks import AcceptedValues, NotNull, run_checks
from farehouse.quality.rules import SOURCE_CHECKS
from tests.support.compare import rows
from tests.support.tables import at, driver, event, payment, rider, trip

VIOLATION_CASES = {
    "optional nulls": (
        {
            "trips_raw": [trip(9, status="no_show", surge_multiplier=None)],
            "riders_raw": [rider(9)],
        },
        [],
        [],
    ),
    "required null": (
        {"drivers_raw": [driver(9, driver_status=None)]},
        [("drivers_raw", "driver_status", "not_null", 1)],
        [("stg_drivers", "driver_status", "not_null", 1)],
    ),
    "repeated and null ids": (
        {"riders_raw": [rider(1), rider(1), rider(None), rider(None)]},
        [
            ("riders_raw", "rider_id", "not_null", 2),
            ("riders_raw", "rider_id", "unique", 1),
        ],
        [],
    ),
    "wrong case": (
        {"driver_status_events_raw": [event(9, "Online")]},
        [("driver_status_events_raw", "status", "accepted_values", 1)],
        [("stg_driver_status_events", "status", "accepted_values", 1)],
    ),
    "orphans": (
        {"payments_raw": [payment(8, 404), payment(9, -1)], "trips_raw": [trip(-1)]},
        [("payments_raw", "trip_id", "relationships", 1)],
        [("stg_payments", "trip_id", "relationships", 2)],
    ),
    "unpaid and too short": (
        {"trips_raw": [trip(9, dropoff_at=at(minutes=5, seconds=59.999))]},
        [],
        [
            ("stg_trips", "trip_id", "has_payment", 1),
            ("stg_trips", "trip_id", "positive_duration", 1),
        ],
    ),
}


def test_per_check_violations_match_suite_counts(spark, messy):
    tables = Tables(spark, messy)
    checks = [check for check in SOURCE_CHECKS if check.table == "payments_raw"]
    check_counts = [
        (check.column, check.name, check.violations(tables).count()) for check in checks
    ]
    suite_counts = rows(
        run_checks(checks, tables), "column_name", "check_name", "violations"
    )
    assert suite_counts == sorted(check_counts)


def test_accepted_values_supports_special_characters(spark, source):
    codes = ("", "it's", "back\\slash\\", "\\'; --", 'é"\n')
    riders = [rider(1, referral_code=code) for code in (*codes, "other", None)]
    checks = [
        AcceptedValues("riders_raw", "referral_code", codes),
        NotNull("riders_raw", "referral_code"),
    ]
    results_df = run_checks(checks, Tables(spark, source(riders_raw=riders)))
    assert rows(results_df, "check_name", "violations") == [
        ("accepted_values", 1),
        ("not_null", 1),
    ]
