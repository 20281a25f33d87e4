"""Test that incremental tables are unaffected by restarts, reruns or the choice of run cutoffs."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse.business_dates import RUN_CUTOFFS
from farehouse.jobs import JOBS
from tests.support.compare import assert_tables_equal, rows, run_reference_sql
from tests.support.failures import SimulatedCrash, crash_before_commit
from tests.support.tables import NOON, at, driver, payment, rider, trip, write_source

SYNCED_NEXT_DAY = {"synced_at": at(days=1)}
BACKDATED_LATE_ARRIVAL = {"created_at": at(days=-60), **SYNCED_NEXT_DAY}


@pytest.mark.parametrize(
    "name",
    [
        "facts_trips_incremental_merge",
        "dim_riders_incremental_merge",
        "trips_latest_state_upsert",
        "drivers_snapshot",
    ],
)
def test_incremental_jobs_are_crash_safe_and_idempotent(spark, messy, warehouse, name):
    def run_job(*cutoffs):
        return JOBS[name](spark, messy, warehouse, cutoffs)

    first_cutoff, second_cutoff, third_cutoff = RUN_CUTOFFS
    first_run_rows = rows(run_job(first_cutoff))
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        run_job(third_cutoff)
    assert rows(run_job()) == first_run_rows
    assert rows(run_job(first_cutoff)) == first_run_rows
    run_job(second_cutoff)
    assert_tables_equal(
        run_job(third_cutoff, third_cutoff), run_reference_sql(messy, name)
    )


@pytest.mark.parametrize(
    "name, rebuilt",
    [
        ("facts_trips_incremental_merge", "facts_trips"),
        ("dim_riders_incremental_merge", "dim_riders"),
        ("trips_latest_state_upsert", "trips_latest_state_upsert"),
    ],
)
def test_custom_cutoffs_match_full_rebuild(spark, messy, name, rebuilt):
    early_cutoffs = [
        datetime(2020, 1, 1),
        datetime(2026, 2, 1),
        datetime(2026, 5, 7, 2),
    ]
    cutoffs = [*early_cutoffs, datetime(2026, 6, 1), None]
    merged_df = JOBS[name](spark, messy, cuts=cutoffs)
    assert_tables_equal(
        merged_df.drop("last_changed_run"), run_reference_sql(messy, rebuilt)
    )


def test_daily_merge_has_bounded_write_amplification(spark, small, warehouse):
    def run_merge(cutoff):
        facts_df = JOBS["facts_trips_incremental_merge"](
            spark, small, warehouse, [cutoff]
        )
        files = Path(warehouse.root).rglob("*.parquet")
        return facts_df, sum(pq.read_metadata(file).num_rows for file in files)

    _, rows_written_before = run_merge(datetime(2026, 5, 10, 1))
    facts_df, rows_written_after = run_merge(datetime(2026, 5, 11, 1))
    changed_df = facts_df.filter("last_changed_run = 2")
    assert not changed_df.filter("requested_at < '2026-05-08'").isEmpty()
    assert (
        rows_written_after - rows_written_before
        < 4 * changed_df.count()
        < facts_df.count() / 10
    )


def test_replaced_payment_is_reassigned_to_new_trip(spark, source):
    source_dir = source(
        trips_raw=[
            trip(1),
            trip(2),
            trip(3),
            trip(3, **SYNCED_NEXT_DAY),
            trip(4, **SYNCED_NEXT_DAY),
        ],
        payments_raw=[
            payment(1, 1),
            payment(1, 2, **BACKDATED_LATE_ARRIVAL),
            payment(4, 4),
        ],
    )
    cutoffs = [at(hours=1), at(hours=2), None]
    facts_df = JOBS["facts_trips_incremental_merge"](spark, source_dir, cuts=cutoffs)
    assert rows(facts_df, "trip_id", "net_revenue", "last_changed_run") == [
        (1, None, 3),
        (2, 19, 3),
        (3, None, 1),
        (4, 19, 3),
    ]


def test_replaced_trip_is_retracted_from_rider_aggregates(spark, source):
    source_dir = source(
        riders_raw=[rider(1), rider(2, **SYNCED_NEXT_DAY), rider(3)],
        trips_raw=[
            trip(1, requested_at=at(days=-2)),
            trip(2, city_id=2),
            trip(2, rider_id=2, **BACKDATED_LATE_ARRIVAL),
            trip(3, rider_id=2),
            trip(4, rider_id=3),
            trip(4, rider_id=3, status="cancelled", **BACKDATED_LATE_ARRIVAL),
        ],
    )
    riders_df = JOBS["dim_riders_incremental_merge"](
        spark, source_dir, cuts=[at(hours=1), None]
    )
    measures = ["rider_lifetime_value", "count_cities_visited", "last_ride_date"]
    assert rows(riders_df, "rider_id", *measures) == [
        (1, 20, 1, at(days=-2)),
        (2, 40, 1, NOON),
        (3, 0, None, None),
    ]


def test_snapshot_adds_version_only_when_updated_at_is_in_later_second(
    spark, source, tmp_path, warehouse
):
    initial_source = source(
        drivers_raw=[driver(driver_id, updated_at=NOON) for driver_id in (1, 2, 3)]
    )
    JOBS["drivers_snapshot"](spark, initial_source, warehouse, [None])
    updates = [
        driver(1, updated_at=at(seconds=0.9), rating=1),
        driver(2, updated_at=at(seconds=1.9)),
    ]
    updated_source = write_source(
        tmp_path / "without the third", {"drivers_raw": updates}
    )
    history_df = JOBS["drivers_snapshot"](spark, updated_source, warehouse, [None])
    open_valid_to = datetime(9999, 12, 31)
    assert rows(history_df, "driver_id", "valid_from", "valid_to", "rating") == [
        (1, NOON, open_valid_to, 4.5),
        (2, NOON, at(seconds=1), 4.5),
        (2, at(seconds=1), open_valid_to, 4.5),
        (3, NOON, open_valid_to, 4.5),
    ]
