"""Test that streams match batch results regardless of batching, arrival order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep

import pytest

from farehouse.jobs import JOBS
from farehouse.streaming.drivers import stream_driver_current_status
from farehouse.streaming.feed import FeedConfig
from farehouse.streaming.fraud_flags import stream_trip_fraud_flags
from farehouse.streaming.unpaid_trips import stream_unpaid_trip_alerts
from tests.support.compare import rows
from tests.support.tables import at, event, payment, trip

ORDER_INDEPENDENT_JOBS = [
    "stream_status_events_upsert",
    "stream_driver_current_status",
    "stream_drivers_history",
    "stream_trip_fraud_flags",
    "stream_city_hourly_demand",
    "stream_provider_failure_rates",
    "stream_unpaid_trip_alerts",
]


def slice_quarter(tables, quarter_index):
    return {
        name: records[
            len(records) * quarter_index // 4 : len(records) * (quarter_index + 1) // 4
        ]
        for name, records in tables.items()
    }


def test_fraud_flag_is_retracted_after_payment_update(spark, source, warehouse):
    def ingest_and_get_flags(**new_records):
        return rows(
            stream_trip_fraud_flags(spark, source(**new_records), warehouse), "trip_id"
        )

    assert (
        ingest_and_get_flags(payments_raw=[payment(1, 1, payment_status="failed")])
        == []
    )
    assert ingest_and_get_flags(trips_raw=[trip(1)]) == [(1,)]
    assert (
        ingest_and_get_flags(payments_raw=[payment(1, 1, created_at=at(minutes=1))])
        == []
    )


def test_unpaid_alert_waits_for_watermark_to_pass_payment_deadline(
    spark, source, warehouse
):
    def ingest_and_get_alerts(**new_records):
        alerts_df = stream_unpaid_trip_alerts(
            spark, source(**new_records), warehouse, end_of_input=False
        )
        return rows(alerts_df, "trip_id")

    due_at = at(minutes=85)
    sync_cutoff = at(hours=48, minutes=85)
    trips = [trip(1), trip(2), trip(2), trip(3)]
    assert ingest_and_get_alerts(trips_raw=trips, payments_raw=[payment(3, 3)]) == []
    assert (
        ingest_and_get_alerts(payments_raw=[payment(9, 9, synced_at=sync_cutoff)]) == []
    )
    assert (
        ingest_and_get_alerts(
            payments_raw=[payment(1, 1, created_at=due_at, synced_at=sync_cutoff)]
        )
        == []
    )
    late_sync = {"synced_at": at(days=4)}
    assert ingest_and_get_alerts(
        trips_raw=[trip(2, **late_sync)], payments_raw=[payment(2, 2, **late_sync)]
    ) == [(2,)]
    alerts_table = warehouse.table("live", "unpaid_trip_alerts")
    assert alerts_table.companion("waiting_trips").read().isEmpty()

    # For files behind the watermark, a trip still matches its payment and a payment retracts its alert.
    assert ingest_and_get_alerts(
        trips_raw=[trip(3), trip(8)], payments_raw=[payment(7, 2)]
    ) == [(8,)]


def test_micro_batch_cleans_up_scratch_files(spark, messy, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*"))
    assert rows(stream_unpaid_trip_alerts(spark, messy, warehouse))
    assert set(checkpoint_dir.rglob("*")) == paths_before


def test_running_stream_ingests_new_files(spark, source, warehouse):
    def wait_for_status(status):
        for _ in range(300):
            status_table = warehouse.table("live", "driver_status_board")
            if status_table.exists and rows(status_table.read(), "status") == [
                (status,)
            ]:
                return
            sleep(0.2)
        pytest.fail(f"the board never showed {status}")

    source_dir = source(driver_status_events_raw=[event(1)])
    with ThreadPoolExecutor() as pool:
        feed_config = FeedConfig(every="1 second")
        future = pool.submit(
            stream_driver_current_status, spark, source_dir, warehouse, feed_config
        )
        try:
            wait_for_status("online")
            source(
                driver_status_events_raw=[
                    event(2, "offline", event_timestamp=at(hours=1))
                ]
            )
            wait_for_status("offline")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result(), "event_id") == [(2,)]
