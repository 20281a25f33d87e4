"""Registry of jobs by name. Each job takes a SparkSession and a source, and returns a DataFrame."""

from farehouse.fraud import anomalies, charges, impossible_trips, networks
from farehouse.history import drivers as driver_history
from farehouse.history import point_in_time
from farehouse.incremental import riders as merged_riders
from farehouse.incremental import status_events as merged_events
from farehouse.incremental import trips as merged_trips
from farehouse.landing import records
from farehouse.ml import cancellations, churn, demand, fares, payment_failures, segments
from farehouse.models import catalog, dictionary, publish
from farehouse.plans import (
    backfill,
    daily,
    export,
    ingest,
    nightly,
    quarantine,
    refresh,
    resume,
)
from farehouse.plans import landing as landing_run
from farehouse.quality import (
    accounting,
    data_tests,
    freshness,
    incidents,
    lateness,
    profile,
    violations,
)
from farehouse.reports import estimates, payments, revenue, riders, supply
from farehouse.streaming import drivers as live_drivers
from farehouse.streaming import fraud_flags, landing, monitors, unpaid_trips

JOBS_BY_TOPIC = {
    "Runs": (
        daily.daily_elt_run,
        quarantine.daily_elt_quarantine_run,
        nightly.nightly_merge_run,
        nightly.daily_elt_incremental_run,
        landing_run.landing_to_marts_run,
        refresh.warehouse_full_refresh,
        resume.elt_resume_after_stop,
        backfill.elt_backfill_missed_runs,
        ingest.raw_ingest_key_cursor,
        export.trips_wide_export,
    ),
    "Single tables": (
        publish.stg_cities,
        publish.stg_drivers,
        publish.stg_riders,
        publish.stg_trips,
        publish.stg_payments,
        publish.stg_driver_status_events,
        publish.int_trips,
        publish.int_payments,
        publish.int_trips_enriched,
        publish.int_driver_metrics,
        publish.int_rider_metrics,
        publish.facts_trips,
        publish.dim_drivers,
        publish.dim_riders,
        publish.dim_cities,
        publish.dim_vehicles,
        catalog.mart_catalog,
        dictionary.warehouse_data_dictionary,
    ),
    "Data quality": (
        data_tests.source_data_tests,
        data_tests.staging_data_tests,
        data_tests.mart_data_tests,
        incidents.gate_incident_log,
        data_tests.assert_completed_trip_has_payment,
        data_tests.assert_completed_trip_duration_positive,
        data_tests.assert_no_negative_revenue,
        freshness.source_freshness,
        freshness.freshness_breach_history,
        lateness.sync_delay_profile,
        lateness.ignored_trip_corrections,
        violations.dq_null_values,
        violations.dq_unaccepted_values,
        violations.dq_orphan_references,
        violations.dq_duplicate_keys,
        accounting.staging_row_accounting,
        accounting.mart_reconciliation,
        profile.approx_raw_column_profile,
        profile.approx_noisy_drivers,
    ),
    "Landing": (records.landing_trips_typed, records.landing_schema_drift),
    "Incremental tables": (
        merged_events.status_events_incremental_merge,
        merged_events.status_events_lookback_merge,
        merged_events.status_events_merge_drift,
        merged_events.status_events_reset,
        merged_events.status_events_full_refresh,
        merged_trips.facts_trips_incremental_merge,
        merged_trips.trips_latest_state_upsert,
        merged_riders.dim_riders_incremental_merge,
    ),
    "Driver history": (
        publish.drivers_snapshot_source,
        driver_history.drivers_snapshot,
        driver_history.drivers_history_rebuild,
        driver_history.snapshot_missed_versions,
        point_in_time.driver_attribute_changes,
        point_in_time.trips_driver_as_of,
        point_in_time.driver_roster_daily,
    ),
    "Reports": (
        revenue.top_drivers_by_revenue,
        revenue.city_top_drivers_monthly,
        revenue.city_daily_revenue,
        revenue.corporate_revenue_totals,
        revenue.surge_impact,
        revenue.revenue_restatement,
        payments.payment_provider_reliability,
        payments.fare_payment_reconciliation,
        riders.rider_cohort_retention,
        riders.rider_value_ranking,
        riders.referral_code_performance,
        supply.driver_online_sessions,
        supply.driver_daily_utilisation,
        supply.city_hourly_supply_demand,
        supply.driver_monthly_churn,
        estimates.approx_active_riders,
        estimates.approx_trip_percentiles,
    ),
    "Fraud": (
        charges.fraud_detection_insights,
        charges.double_charges,
        impossible_trips.trips_while_offline,
        impossible_trips.trips_while_suspended,
        impossible_trips.overlapping_driver_trips,
        networks.rider_driver_collusion_pairs,
        networks.fraud_rings,
        networks.fraud_risk_propagation,
        networks.suspended_driver_vehicle_links,
        anomalies.trip_anomaly_scores,
    ),
    "Streams": (
        live_drivers.stream_status_events_upsert,
        live_drivers.stream_driver_current_status,
        live_drivers.stream_drivers_history,
        landing.stream_landing_payments,
        fraud_flags.stream_trip_fraud_flags,
        unpaid_trips.stream_unpaid_trip_alerts,
        monitors.stream_city_hourly_demand,
        monitors.stream_provider_failure_rates,
    ),
    "Predictions": (
        fares.expected_fare_model,
        cancellations.trip_cancellation_model,
        payment_failures.payment_failure_model,
        churn.rider_churn_model,
        segments.rider_segments,
        demand.city_demand_forecast,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
