"""Test the SCD Type 2 history jobs on one synthetic driver's versions with hand-computed results."""

from datetime import date, datetime

from tests.support.compare import rows
from tests.support.tables import driver, trip

FIRST = datetime(2026, 5, 17)
SECOND = datetime(2026, 5, 18, 0, 0, 1)
THIRD = datetime(2026, 5, 19)
DRIVER_VERSIONS = [
    driver(1, updated_at=FIRST.replace(microsecond=900_000)),
    driver(1, updated_at=FIRST, rating=1),
    driver(1, updated_at=SECOND, rating=None, vehicle_id="V2"),
    driver(1, updated_at=THIRD, rating=None, vehicle_id="V2", driver_status="inactive"),
    driver(1, updated_at=None),
    driver(-1),
]


def test_snapshot_source_keeps_valid_rows_and_truncates_to_seconds(job):
    source_df = job("drivers_snapshot_source", drivers_raw=DRIVER_VERSIONS)
    timestamps = [None, *map(str, (FIRST, FIRST, SECOND, THIRD))]
    assert rows(source_df, "updated_at") == [(ts,) for ts in timestamps]


def test_versions_in_same_second_deduplicate_to_first_loaded_row(job):
    history_df = job("drivers_history_rebuild", drivers_raw=DRIVER_VERSIONS)
    assert rows(
        history_df, "version_no", "valid_from", "valid_to", "rating", "is_current"
    ) == [
        (1, FIRST, SECOND, 4.5, False),
        (2, SECOND, THIRD, None, False),
        (3, THIRD, datetime(9999, 12, 31), None, True),
    ]


def test_version_between_snapshots_is_reported_as_missed(job):
    synced_versions = [
        row | {"synced_at": row["updated_at"] or FIRST} for row in DRIVER_VERSIONS
    ]
    missed_df = job(
        "snapshot_missed_versions", drivers_raw=synced_versions, cuts=[FIRST, None]
    )
    assert rows(missed_df, "version_no", "valid_from", "valid_to") == [
        (2, SECOND, THIRD)
    ]


def test_change_to_null_is_logged_once(job):
    assert rows(job("driver_attribute_changes", drivers_raw=DRIVER_VERSIONS)) == [
        (1, SECOND, "rating", "4.50", None),
        (1, SECOND, "vehicle_id", "V1", "V2"),
        (1, THIRD, "driver_status", "active", "inactive"),
    ]


def test_trip_joins_driver_version_as_of_request_time(job):
    request_times = [datetime(2026, 5, 16), FIRST, datetime(2026, 5, 18), SECOND]
    trips = [trip(trip_id, requested_at=ts) for trip_id, ts in enumerate(request_times)]
    joined_df = job("trips_driver_as_of", drivers_raw=DRIVER_VERSIONS, trips_raw=trips)
    assert rows(joined_df, "trip_id", "valid_from", "vehicle_mismatch") == [
        (0, None, None),
        (1, FIRST, False),
        (2, FIRST, False),
        (3, SECOND, True),
    ]


def test_daily_roster_reflects_state_at_exactly_midnight(job):
    assert rows(job("driver_roster_daily", drivers_raw=DRIVER_VERSIONS)) == [
        (date(2026, 5, 17), 1, "active", 1, 4.5),
        (date(2026, 5, 18), 1, "active", 1, 4.5),
        (date(2026, 5, 19), 1, "inactive", 1, None),
    ]
