"""Test the data quality reports on small synthetic inputs with hand-computed results."""

from datetime import datetime

from tests.support.compare import rows
from tests.support.tables import (
    at,
    city,
    make_clean_tables,
    driver,
    event,
    payment,
    rider,
    trip,
)


def test_null_check_covers_only_required_columns_of_staged_rows(job):
    trip_with_nulls = trip(2, status=None, pickup_at=None)
    trips = [
        trip(1, surge_multiplier=None, vehicle_id=""),
        trip(1, status=None),
        trip_with_nulls,
    ]
    violations = rows(job("dq_null_values", trips_raw=trips, riders_raw=[rider(1)]))
    assert violations == [("stg_trips", 2, "pickup_at"), ("stg_trips", 2, "status")]


def test_accepted_values_are_compared_exactly(job):
    statuses = ["completed", None, "Completed", "", "Completed"]
    trips = [trip(trip_id, status=status) for trip_id, status in enumerate(statuses)]
    assert rows(job("dq_unaccepted_values", trips_raw=trips)) == [
        ("stg_trips", "status", "", 1, 3),
        ("stg_trips", "status", "Completed", 2, 2),
    ]


def test_orphan_check_flags_negative_foreign_keys_and_ignores_nulls(job):
    orphans_df = job(
        "dq_orphan_references",
        drivers_raw=[driver(1, city_id=9), driver(-1)],
        driver_status_events_raw=[event(1), event(2, driver_id=-1)],
        trips_raw=[trip(1, city_id=None)],
    )
    expected = [
        ("stg_driver_status_events", 2, "driver_id", -1),
        ("stg_trips", 1, "rider_id", 1),
    ]
    assert rows(orphans_df) == expected


def test_duplicate_key_check_distinguishes_exact_duplicates_from_versions(job):
    cities = [*map(city, (1, 1, -2, -2, 3, None, None)), city(-2, country=None)]
    duplicates_df = job("dq_duplicate_keys", cities_raw=cities)
    assert rows(duplicates_df) == [("cities_raw", -2, 3, 2), ("cities_raw", 1, 2, 1)]


def test_sync_delay_bucket_upper_bound_is_inclusive(job):
    delays = [1, 1.0001, 720, 721]
    trips = [trip(1, synced_at=at(hours=hours)) for hours in delays] + [
        trip(2, created_at=None)
    ]
    profile_df = job("sync_delay_profile", trips_raw=trips).drop("table_name")
    assert rows(profile_df) == [(None, 1, 1), (1, 1, 0.25), (2, 1, 0.5), (720, 1, 0.75)]


def test_only_later_changes_of_rider_status_or_fare_are_corrections(job):
    changes = [{"actual_fare": 25}, {"status": "cancelled"}, {"vehicle_id": "V2"}]
    trips = [*map(trip, range(4)), trip(3, actual_fare=1, updated_at=at(minutes=1))]
    trips += [
        trip(trip_id, updated_at=at(days=1), **change)
        for trip_id, change in enumerate(changes)
    ]
    corrections_df = job("ignored_trip_corrections", trips_raw=trips)
    assert rows(corrections_df, "trip_id", "gross_change") == [(0, 5), (1, -20)]


def test_incidents_open_and_resolve_in_first_run_after_row_arrives(job, source):
    def nightly_run_time(day, second=0):
        return datetime(2026, 5, day, 1, 0, second)

    def superseding_timestamps(day):
        return {"synced_at": nightly_run_time(day), "created_at": at(days=-day)}

    source(**make_clean_tables())
    incidents_df = job(
        "gate_incident_log",
        trips_raw=[
            trip(7, status="no_show", rider_id=7, vehicle_id=None),
            trip(7, status="no_show", rider_id=7, **superseding_timestamps(2)),
        ],
        riders_raw=[rider(7, synced_at=nightly_run_time(4, second=1))],
        payments_raw=[
            payment(1, 1, payment_status="failed", **superseding_timestamps(3)),
            payment(1, 1, **superseding_timestamps(6)),
            payment(1, 2, **superseding_timestamps(25)),
        ],
    )
    first_run_time = datetime(2026, 4, 30, 1)
    assert rows(incidents_df.drop("table_name")) == [
        (
            "rider_id",
            "relationships",
            7,
            first_run_time,
            5,
            nightly_run_time(5),
            "related_row",
        ),
        (
            "trip_id",
            "has_payment",
            1,
            nightly_run_time(3),
            3,
            nightly_run_time(6),
            "related_row",
        ),
        ("trip_id", "has_payment", 1, nightly_run_time(20), 1, None, None),
        (
            "vehicle_id",
            "not_null",
            7,
            first_run_time,
            2,
            nightly_run_time(2),
            "own_row",
        ),
    ]


def test_every_raw_row_is_counted_in_exactly_one_category(job):
    cities = [*map(city, (None, -1, -1, 0, 0, 0, 0)), *[city(0, country=None)] * 4]
    row_counts_df = job("staging_row_accounting", cities_raw=cities).filter(
        "raw_rows > 0"
    )
    assert rows(row_counts_df) == [("cities_raw", 11, 1, 2, 1, 3, 4)]
