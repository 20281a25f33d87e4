"""End-to-end tests of warehouse state after job runs, including reruns and interrupted runs."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from farehouse.jobs import JOBS
from farehouse.models.registry import store, get_stored_table
from farehouse.plans.backfill import elt_backfill_missed_runs
from farehouse.plans.daily import daily_elt_run
from farehouse.plans.export import trips_wide_export
from farehouse.plans.resume import BuildStoppedError, attempt_build
from farehouse.sources.files import Journal
from farehouse.sources.warehouse import RunInProgressError
from tests.support.compare import assert_tables_equal, rows, run_reference_sql
from tests.support.tables import at, make_clean_tables, landing_record, trip

DRIVER_RANKINGS = "top_drivers_by_revenue", "city_top_drivers_monthly"


def states(report_df):
    return [state for _, state in rows(report_df, "step_no", "state")]


def test_failed_run_is_reported_and_releases_lock(spark, tmp_path, warehouse):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        daily_elt_run(spark, str(tmp_path / "nowhere"), warehouse)
    report_df = warehouse.table("operations", "run_report").read()
    assert states(report_df) == ["failed"] + ["skipped"] * 5
    with warehouse.exclusive_run("another"), pytest.raises(RunInProgressError):
        daily_elt_run(spark, str(tmp_path), warehouse)


def test_build_resumes_after_kill_and_intervening_run(spark, messy, warehouse):
    with pytest.raises(BuildStoppedError):
        attempt_build(
            warehouse, messy, "monday", lambda name: name == "int_trips_enriched"
        )
    trips_table = get_stored_table(warehouse, "stg_trips")
    store(
        warehouse,
        "stg_trips",
        trips_table.read().where("status = 'completed'"),
        run_no=2,
    )
    run_journal = Journal(spark, f"{warehouse.root}/_runs")
    run_journal.add({"run_no": 3, "job": "build monday", "active": True})

    with pytest.raises(RunInProgressError):
        attempt_build(warehouse, messy, "tuesday")
    tables = attempt_build(warehouse, messy, "monday")
    for name, table in tables.items():
        assert_tables_equal(table.read(), run_reference_sql(messy, name))
    expected_attempts = {"int_payments": 1, "stg_trips": 2, "int_trips": 2}
    assert {
        name: tables[name].notes["attempt"] for name in expected_attempts
    } == expected_attempts


def test_backfill_overwrites_only_partitions_in_date_range(spark, messy, warehouse):
    def get_partition_paths():
        paths = warehouse.table("operations", "run_totals").paths
        return {Path(path).name: path for path in paths}

    elt_backfill_missed_runs(
        spark, messy, warehouse, date(2026, 5, 9), date(2026, 5, 19)
    )
    warehouse.table("operations", "run_totals").compact()
    paths_before = get_partition_paths()
    backfill_df = elt_backfill_missed_runs(
        spark, messy, warehouse, last_date=date(2026, 5, 9)
    )
    assert backfill_df.count() == 10
    overwritten = [
        name
        for name, path in paths_before.items()
        if get_partition_paths()[name] != path
    ]
    assert overwritten == ["run_date=2026-05-09"]
    totals_df = warehouse.table("operations", "run_totals").read()
    assert_tables_equal(totals_df, run_reference_sql(messy, "elt_backfill_missed_runs"))


def test_export_is_partitioned_by_month_and_fully_overwritten(spark, source, warehouse):
    trips = [trip(1), trip(2, requested_at=at(days=31)), trip(3, requested_at=None)]
    source_dir = source(trips_raw=trips)
    trips_wide_export(spark, source_dir, warehouse)
    assert rows(trips_wide_export(spark, source_dir, warehouse), "trip_id") == [
        (1,),
        (2,),
        (3,),
    ]
    warehouse.table("exports", "trips_wide").compact()
    (export_path,) = warehouse.table("exports", "trips_wide").paths
    assert sorted(
        partition.name for partition in Path(export_path).glob("trip_month=*")
    ) == [
        "trip_month=2026-03-01",
        "trip_month=2026-04-01",
        "trip_month=__HIVE_DEFAULT_PARTITION__",
    ]


def test_each_landing_record_has_exactly_one_outcome(job, source, warehouse):
    earlier = {"created_at": "2026-01-01 00:00:00"}
    tied = {"created_at": "2026-03-02 12:00:00"}
    trip_fields = {
        "rider_id": 1,
        "driver_id": 9,
        "status": "completed",
        "actual_fare": "0.123456789",
    }
    payment_fields = {"payment_status": "success", "amount": 7, "fee": 2}
    fare, nulls = Decimal("0.123456789"), [None] * 5
    total_spend = 40 + fare
    # The payloads are synthetic, and some are intentionally corrupted.
    cases = [
        (
            "trips",
            {"trip_id": 3, **trip_fields, **earlier},
            "published",
            [3, fare, None, None, total_spend],
        ),
        (
            "payments",
            {"payment_id": 5, "trip_id": 1, **payment_fields},
            "published",
            [1, 20, 24, 1, total_spend],
        ),
        (
            "payments",
            {"payment_id": 6, "trip_id": 99, **payment_fields},
            "no_trip",
            nulls,
        ),
        ("trips", {"trip_id": 1, **trip_fields, **tied}, "superseded", nulls),
        ("trips", {"trip_id": 3, **earlier}, "superseded", nulls),
        ("trips", {"trip_id": -1}, "bad_id", nulls),
        ("payments", {"trip_id": 1}, "bad_id", nulls),
        ("trips", {"trip_id": "one"}, "bad_value", nulls),
        ("trips", [], "malformed", nulls),
        ("Trips", {"trip_id": 8}, "unknown_table", nulls),
    ]
    records = [
        landing_record(json.dumps(case[1]), case[0], load_seq=n)
        for n, case in enumerate(cases, -9)
    ]
    source(**make_clean_tables(), landing_records=records * 2)
    expected = [(n, case[0], case[2], *case[3]) for n, case in enumerate(cases, -9)]
    for _ in range(2):
        assert rows(job("landing_to_marts_run", warehouse=warehouse)) == expected
        assert rows(get_stored_table(warehouse, "facts_trips").read(), "trip_id") == [
            (1,),
            (2,),
            (3,),
        ]
        rejects_df = warehouse.table("quarantine", "landed_trips_rejects").read()
        assert rows(rejects_df, "payload") == [("[]",), ('{"trip_id": "one"}',)]


def test_data_dictionary_describes_every_stored_column(job, source, warehouse):
    assert job(
        "warehouse_data_dictionary", warehouse=warehouse, rebuild=False
    ).isEmpty()
    dictionary_df = job(
        "warehouse_data_dictionary", warehouse=warehouse, **make_clean_tables()
    )
    job("stg_trips", warehouse=warehouse)
    assert_tables_equal(
        job("warehouse_data_dictionary", warehouse=warehouse, rebuild=False),
        dictionary_df,
    )

    columns = dictionary_df.toPandas().set_index(["table_name", "column_name"])
    assert dict(columns.layer.value_counts()) == {
        "staging": 45,
        "intermediate": 71,
        "marts": 46,
    }
    assert columns.table_description.nunique() == 15
    assert columns.column_description.str.endswith(".").all()
    metadata_cols = ["column_no", "data_type", "raw_sources", "checks", "row_count"]
    status = ("stg_trips", "status")
    net_revenue = ("dim_drivers", "net_revenue")
    assert columns.loc[[status, net_revenue], metadata_cols].values.tolist() == [
        [9, "string", "trips_raw", "accepted_values,not_null", 3],
        [12, "decimal(38,9)", "drivers_raw,payments_raw,trips_raw", None, 2],
    ]
