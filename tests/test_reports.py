"""Test each report's edge cases on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime

from tests.support.compare import rows
from tests.support.tables import (
    NOON,
    at,
    city,
    driver,
    event,
    payment,
    rider,
    shift,
    trip,
)

MARCH, APRIL, MAY = (date(2026, month, 1) for month in (3, 4, 5))
TODAY = NOON.date()


def test_monthly_top_drivers_break_ties_by_id_and_compute_share_over_all_known_drivers(
    job,
):
    trips = [trip(n, driver_id=n) for n in (1, 2, 3, 9)]
    top_drivers_df = job(
        "city_top_drivers_monthly",
        drivers_raw=[driver(1), driver(2), driver(3)],
        trips_raw=[
            *trips,
            trip(4, requested_at=datetime(2026, 4, 1)),
            trip(5, city_id=None),
        ],
        payments_raw=[
            payment(1, 1),
            payment(2, 2),
            payment(3, 3, amount=39),
            payment(9, 9),
        ],
        places=2,
    )
    assert rows(top_drivers_df) == [
        (1, MARCH, 1, 3, 1, 38, 0.5),
        (1, MARCH, 2, 1, 1, 19, 0.25),
        (1, APRIL, 1, 1, 1, 0, None),
    ]


def test_rolling_revenue_window_spans_seven_calendar_days(job):
    trips = [trip(day, requested_at=at(days=day)) for day in (0, 6, 7)]
    revenue_df = job(
        "city_daily_revenue",
        cities_raw=[city(1)],
        trips_raw=[*trips, trip(8, status="no_show")],
        payments_raw=[payment(n, n, amount=n + 2) for n in (0, 6, 7, 8)],
    )
    assert rows(revenue_df) == [
        (1, TODAY, "Northby", 2, 1, 20, 1, 1),
        (1, date(2026, 3, 8), "Northby", 1, 1, 20, 7, 8),
        (1, date(2026, 3, 9), "Northby", 1, 1, 20, 8, 15),
    ]


def test_subtotals_count_distinct_riders_and_group_null_city_separately(job):
    totals_df = job(
        "corporate_revenue_totals",
        trips_raw=[
            trip(1, is_corporate=True),
            trip(2, city_id=None, is_corporate=None),
        ],
        payments_raw=[payment(1, 1)],
    )
    assert rows(totals_df.filter("trip_month IS NULL").drop("trip_month")) == [
        ("---", None, None, 2, 1, 40, 19),
        ("--F", None, "N", 1, 1, 20, 0),
        ("--F", None, "Y", 1, 1, 20, 19),
        ("-C-", None, None, 1, 1, 20, 0),
        ("-C-", 1, None, 1, 1, 20, 19),
        ("-CF", None, "N", 1, 1, 20, 0),
        ("-CF", 1, "Y", 1, 1, 20, 19),
    ]


def test_only_late_arriving_rows_restate_a_closed_day(job):
    on_time, late = (
        {"synced_at": datetime(2026, 5, 10, 1, 0, second)} for second in (0, 1)
    )
    open_day_trip = trip(3, requested_at=datetime(2026, 5, 10), **late)
    restated_df = job(
        "revenue_restatement",
        trips_raw=[
            trip(1),
            trip(2, city_id=2),
            open_day_trip,
            trip(4, city_id=4, **late),
        ],
        payments_raw=[payment(1, 1, **on_time), payment(2, 2, **late)],
    )
    assert rows(restated_df) == [(2, TODAY, 1, 1, 0, 19, 19), (4, TODAY, 0, 1, 0, 0, 0)]


def test_payment_recovery_requires_strictly_later_success(job):
    failures = [payment(n, n, payment_status="failed") for n in (1, 2, 3)]
    next_day_retry = payment(5, 2, created_at=at(days=1), payment_provider="paypal")
    payments = [
        *failures,
        payment(4, 1),
        next_day_retry,
        payment(6, 6, payment_status="pending"),
    ]
    assert rows(job("payment_provider_reliability", payments_raw=payments)) == [
        (TODAY, "stripe", "GBP", 5, 1, 3, 0.75, 1, 20, 1),
        (date(2026, 3, 3), "paypal", "GBP", 1, 1, 0, 0, 0, 20, 1),
    ]


def test_fare_reconciliation_detects_every_mismatch_type(job):
    amounts = {1: 20, 3: 19.75, 4: 20, 5: 20, 7: 5}
    mismatches_df = job(
        "fare_payment_reconciliation",
        trips_raw=[
            *map(trip, (1, 2, 3, 4)),
            trip(5, actual_fare=None),
            trip(6, actual_fare=0),
        ],
        payments_raw=[
            *(payment(n, n, amount=paid) for n, paid in amounts.items()),
            payment(8, 4),
        ],
    )
    assert rows(mismatches_df) == [
        (2, "unpaid", 20, 0, -20),
        (3, "underpaid", 20, 19.75, -0.25),
        (4, "overpaid", 20, 40, 20),
        (5, "no_fare", None, 20, None),
        (7, "no_trip", None, 5, None),
    ]


def test_cohorts_use_calendar_months_and_include_riders_without_trips(job):
    days = map(
        datetime.fromisoformat, ["2025-12-31", "2026-01-01", "2026-02-01", "2026-02-09"]
    )
    cohorts_df = job(
        "rider_cohort_retention",
        riders_raw=[rider(1), rider(2), rider(3, signup_date=None)],
        trips_raw=[trip(trip_id, requested_at=day) for trip_id, day in enumerate(days)],
    )
    january = date(2026, 1, 1)
    assert rows(cohorts_df) == [
        (january, 0, 2, 1, 0.5, 20),
        (january, 1, 2, 1, 0.5, 40),
    ]


def test_ranking_includes_all_riders_and_breaks_ties_by_lowest_id(job):
    fares = {1: -5, 2: 20, 3: 20, 9: 99}
    ranking_df = job(
        "rider_value_ranking",
        riders_raw=[rider(rider_id) for rider_id in (1, 2, 3, 4)],
        trips_raw=[trip(n, rider_id=n, actual_fare=fare) for n, fare in fares.items()],
    )
    assert rows(ranking_df) == [
        (1, -5, 4, 8, 35),
        (2, 20, 1, 1, 20),
        (3, 20, 2, 3, 40),
        (4, 0, 3, 6, 40),
    ]


def test_referral_codes_ignore_padding_and_ascii_case_only(job):
    codes = [" vip ", "VIP", "é", "É", " ", None]
    performance_df = job(
        "referral_code_performance",
        riders_raw=[
            rider(rider_id, referral_code=code)
            for rider_id, code in enumerate(codes, 1)
        ],
        trips_raw=[trip(1), trip(2), trip(3, rider_id=2, status="cancelled")],
    )
    assert rows(performance_df) == [
        (None, 2, 0, 0, 0, 0),
        ("VIP", 2, 1, 0.5, 2, 40),
        ("É", 1, 0, 0, 0, 0),
        ("é", 1, 0, 0, 0, 0),
    ]


def test_sessionization_ignores_consecutive_duplicate_statuses(job):
    statuses = [
        "offline",
        "online",
        "online",
        "offline",
        "offline",
        "online",
        "offline",
        "online",
    ]
    seconds = [0, 1, 2, 10.9, 11, 20, 20, 30]
    events = [
        event(event_id, status, event_timestamp=at(seconds=second))
        for event_id, (status, second) in enumerate(zip(statuses, seconds))
    ]
    assert rows(job("driver_online_sessions", driver_status_events_raw=events)) == [
        (1, 1, at(seconds=1), at(seconds=10.9), 9),
        (5, 1, at(seconds=20), at(seconds=20), 0),
        (7, 1, at(seconds=30), None, None),
    ]


def test_utilisation_splits_at_midnight_and_counts_overlaps_once(job):
    trip_intervals = [(10, 11.25), (11.75, 12.5), (12, 12.25)]
    utilisation_df = job(
        "driver_daily_utilisation",
        driver_status_events_raw=[*shift(1, 11, 13), *shift(3, 48, 72.5)],
        trips_raw=[
            trip(trip_id, pickup_at=at(hours=start), dropoff_at=at(hours=end))
            for trip_id, (start, end) in enumerate(trip_intervals)
        ],
    )
    assert rows(utilisation_df) == [
        (1, day, 3600, 1800, 0.5) for day in (TODAY, date(2026, 3, 3))
    ]


def test_hourly_supply_counts_driver_once_per_online_hour(job):
    supply_df = job(
        "city_hourly_supply_demand",
        drivers_raw=[driver(1)],
        driver_status_events_raw=[*shift(1, 0, 0.25), *shift(3, 0.5, 2)],
        trips_raw=[
            trip(1),
            trip(2, status="no_show"),
            trip(3, requested_at=at(hours=2)),
        ],
    )
    assert rows(supply_df) == [
        (1, NOON, 2, 1, 2),
        (1, at(hours=1), 0, 1, 0),
        (1, at(hours=2), 1, 0, None),
    ]


def test_monthly_churn_counts_churned_and_reactivated_drivers(job):
    active_days = [(1, 0), (1, 60), (2, 0), (2, 30)]
    churn_df = job(
        "driver_monthly_churn",
        drivers_raw=[driver(1), driver(2)],
        trips_raw=[
            trip(trip_id, driver_id=driver_id, requested_at=at(days=day))
            for trip_id, (driver_id, day) in enumerate(active_days)
        ],
    )
    assert rows(churn_df) == [
        (1, MARCH, 2, 2, 0, 0, 0),
        (1, APRIL, 1, 0, 1, 0, 1),
        (1, MAY, 1, 0, 0, 1, 1),
    ]


def test_vehicle_dimension_combines_driver_and_trip_sources(job):
    trips = [trip(1), trip(2, driver_id=9), trip(3, vehicle_id="v1", status="no_show")]
    drivers = [driver(1), driver(2, vehicle_id="")]
    vehicles_df = job("dim_vehicles", drivers_raw=drivers, trips_raw=trips)
    assert rows(vehicles_df) == [
        ("V1", 1, 2, 2, 40, NOON, NOON),
        ("v1", 0, 0, 0, 0, None, None),
    ]


def test_surge_band_upper_bounds_are_inclusive(job):
    surges = [None, 1, 2, 10, 10.01]
    trips = [
        trip(trip_id, surge_multiplier=surge) for trip_id, surge in enumerate(surges)
    ]
    no_show_trip = trip(5, surge_multiplier=1.01, status="no_show", actual_fare=5)
    impact_df = job(
        "surge_impact", trips_raw=[*trips, no_show_trip], payments_raw=[payment(1, 1)]
    )
    assert rows(impact_df) == [
        (1, "extreme", 1, 1, 0, 1, 20, 0),
        (1, "high", 1, 1, 0, 1, 20, 0),
        (1, "low", 2, 1, 1, 0.5, 20, 0),
        (1, "none", 1, 1, 0, 1, 20, 19),
        (1, "unknown", 1, 1, 0, 1, 20, 0),
    ]


def test_rider_without_trips_has_zero_lifetime_value_and_null_city_count(job):
    trips = [trip(1), trip(2), trip(3, city_id=2), trip(4, city_id=None)]
    metrics_df = job(
        "int_rider_metrics", riders_raw=[rider(1), rider(2)], trips_raw=trips
    )
    columns = "rider_lifetime_value", "rider_total_trips", "count_cities_visited"
    assert rows(metrics_df, "rider_id", *columns) == [(1, 80, 4, 2), (2, 0, 0, None)]


def test_city_staging_deduplicates_by_earliest_launch_date(job):
    cities = [
        city(1, launch_date=APRIL),
        city(1, launch_date=MARCH, country=None),
        city(-1),
    ]
    assert rows(job("stg_cities", cities_raw=cities)) == [(1, "Northby", None, MARCH)]
