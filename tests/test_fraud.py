"""Test each fraud detection job on synthetic boundary cases with hand-computed results."""

from tests.support.compare import rows
from tests.support.tables import NOON, at, driver, event, payment, trip


def make_trips_for_pairs(*pairs, **changes):
    """Return one trip for each (rider_id, driver_id) pair."""
    return [
        trip(trip_id, rider_id=rider_id, driver_id=driver_id, **changes)
        for trip_id, (rider_id, driver_id) in enumerate(pairs)
    ]


def test_double_charge_requires_repeated_successful_payment_of_same_amount(job):
    non_matching_changes = [
        {"amount": 21},
        {"currency": "EUR"},
        {"payment_status": "failed"},
    ]
    payments = [
        *(
            payment(payment_id, 1, **change)
            for payment_id, change in enumerate(non_matching_changes)
        ),
        *[payment(5, 1), payment(5, 1), payment(6, 1)],
        payment(4, 1, created_at=at(minutes=27, seconds=0.9)),
        *[payment(7, 2, currency=None), payment(8, 2, currency=None, created_at=None)],
    ]
    assert rows(job("double_charges", payments_raw=payments)) == [
        (4, 1, 20, "GBP", 5, 60),
        (6, 1, 20, "GBP", 5, 0),
        (7, 2, 20, None, 8, None),
    ]


def test_offline_status_uses_latest_event_as_of_pickup(job):
    pickup_at = at(minutes=5)
    events = [
        *[event(1, "offline"), event(2, event_timestamp=pickup_at)],
        *[event(3, driver_id=2), event(4, "offline", driver_id=2)],
        event(5, driver_id=3, event_timestamp=at(minutes=5, microseconds=1)),
    ]
    trips = make_trips_for_pairs((1, 1), (1, 2), (1, 3))
    offline_trips_df = job(
        "trips_while_offline", trips_raw=trips, driver_status_events_raw=events
    )
    assert rows(offline_trips_df) == [
        (1, 2, pickup_at, "offline", 4, NOON),
        (2, 3, pickup_at, "no_event", None, None),
    ]


def test_suspension_interval_includes_start_and_excludes_end(job):
    statuses = ["suspended", "suspended", "active", "suspended"]
    drivers = [
        driver(1, driver_status=s, updated_at=at(hours=h))
        for h, s in enumerate(statuses)
    ]
    trips = [trip(hour + 1, requested_at=at(hours=hour)) for hour in range(-1, 4)]
    suspensions_df = job("trips_while_suspended", drivers_raw=drivers, trips_raw=trips)
    assert rows(suspensions_df) == [
        (1, NOON, at(hours=2), 2, 40),
        (1, at(hours=3), None, 1, 20),
    ]


def test_overlap_checks_all_earlier_trips_and_excludes_adjacent_intervals(job):
    trips = [
        trip(trip_id, pickup_at=at(minutes=start), dropoff_at=at(minutes=end))
        for trip_id, (start, end) in enumerate(
            [(0, 30), (5, 10), (20, 40), (40, 50), (45, 45)]
        )
    ]
    assert rows(job("overlapping_driver_trips", trips_raw=trips)) == [
        (1, 1, at(minutes=5), 0, at(minutes=30), 300),
        (2, 1, at(minutes=20), 0, at(minutes=30), 600),
    ]


def test_collusion_requires_five_trips_and_half_of_rider_trips(job):
    pairs = [(1, 1)] * 5 + [(1, 2)] * 4 + [(1, 3)] + [(2, 1)] * 5 + [(2, 2), (2, 3)] * 3
    suspect_pairs_df = job(
        "rider_driver_collusion_pairs",
        trips_raw=make_trips_for_pairs(*pairs, *[(3, 4)] * 4),
        payments_raw=[payment(1, 0), payment(2, 0)],
    )
    assert rows(suspect_pairs_df) == [(1, 1, 5, 0.5, 0.5, 1, 100)]


def test_fraud_rings_are_connected_components_of_pairs_with_two_flagged_trips(job):
    pairs = [(1, 5), (1, 4), (2, 5), (4, 9)] * 2 + [(2, 9)]
    assert rows(
        job("fraud_rings", trips_raw=make_trips_for_pairs(*pairs, surge_multiplier=11))
    ) == [
        ("driver", 4, 4, 4, 6),
        ("driver", 5, 4, 4, 6),
        ("driver", 9, 9, 2, 2),
        ("rider", 1, 4, 4, 6),
        ("rider", 2, 4, 4, 6),
        ("rider", 4, 9, 2, 2),
    ]


def test_risk_propagates_to_unflagged_rider_through_shared_driver(job):
    trips = [trip(1, surge_multiplier=11), trip(2, rider_id=2, surge_multiplier=10)]
    assert rows(job("fraud_risk_propagation", trips_raw=trips, steps=2)) == [
        ("driver", 1, 2, 0.5, 0.5),
        ("rider", 1, 1, 1, 0.75),
        ("rider", 2, 1, 0, 0.25),
    ]


def test_shared_vehicles_link_known_drivers_to_currently_suspended_drivers(job):
    previously_suspended = driver(5, driver_status="suspended", updated_at=at(days=-40))
    drivers = [
        driver(1, driver_status="suspended"),
        *map(driver, (2, 3, 4, 5)),
        previously_suspended,
    ]
    driver_vehicles = [(1, "A"), (2, "A"), (2, "B"), (3, "B")]
    driver_vehicles += [(9, "B"), (9, "C"), (4, "C"), (1, ""), (5, "")]
    trips = [
        trip(i, driver_id=driver_id, vehicle_id=vehicle_id)
        for i, (driver_id, vehicle_id) in enumerate(driver_vehicles)
    ]
    links_df = job(
        "suspended_driver_vehicle_links", drivers_raw=drivers, trips_raw=trips
    )
    assert rows(links_df) == [(1, 0, 1), (2, 1, 1), (3, 2, 1)]
