"""Synthetic raw tables dominated by edge cases.

IDs are duplicated with conflicting values, one hot key of each kind holds a third of the rows,
timestamps fall on and around the boundaries that jobs depend on, and rows can arrive in any run.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support.tables import city, driver, event, payment, rider, trip

ANCHOR_TIMESTAMPS = [
    datetime(2025, 12, 31, 23),
    datetime(2026, 1, 31, 23),
    datetime(
        2026, 3, 8, 1, 30
    ),  # Half an hour before the DST gap in the test session's time zone.
    datetime(2026, 4, 27, 0),
    datetime(2026, 4, 30, 0),
    datetime(2026, 5, 7, 0),
    datetime(2026, 5, 9, 23),
    datetime(2026, 5, 18, 23),
]
OFFSETS_SECONDS = [
    0,
    0,
    1e-6,
    0.4,
    1,
    59.999999,
    60,
    900,
    1800.7,
    3599.5,
    3600,
    3600.000001,
    7200,
    86400,
]
DELAYS_HOURS = [0, 1, 1, 1, 2, 47, 48, 49, 300, 2000]
MAX_ID = 2**63 - 1


def make_messy_tables(seed: int, size: int = 600) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def random_id(cardinality):
        if rng.random() < 1 / 3:
            return 1
        return (
            choice([-1, MAX_ID]) if rng.random() < 0.04 else rng.randrange(cardinality)
        )

    def add_random_offset(ts):
        return ts + timedelta(seconds=choice(OFFSETS_SECONDS))

    def random_timestamp():
        return add_random_offset(add_random_offset(choice(ANCHOR_TIMESTAMPS)))

    def random_category(*accepted):
        valid_value = choice(accepted)
        malformed_values = ["", valid_value.title(), f" {valid_value}", "ünknown"]
        return choice(malformed_values) if rng.random() < 0.06 else valid_value

    def random_amount():
        return choice([0, -3.5, 0.01, 10, 10, 10, 20, 33.33, 9999999999.99])

    def make_city():
        return (
            city(
                random_id(5),
                city_name=random_category("a", "b"),
                launch_date=random_timestamp().date(),
            ),
            random_timestamp(),
        )

    def make_driver():
        updated_at = random_timestamp()
        return (
            driver(
                random_id(size // 20),
                city_id=random_id(6),
                driver_status=random_category(
                    "active", "active", "suspended", "inactive"
                ),
                vehicle_id=random_category(f"v{random_id(20)}"),
                rating=choice([0, 3.33, 4.5, 5]),
                created_at=random_timestamp(),
                updated_at=updated_at,
            ),
            updated_at,
        )

    def make_rider():
        created_at = random_timestamp()
        return (
            rider(
                random_id(size // 12),
                signup_date=random_timestamp().date(),
                referral_code=choice(
                    [None, "", "  ", "go", " GO ", "go\t", "straße", "é" * 3000]
                ),
                created_at=created_at,
            ),
            created_at,
        )

    def make_trip():
        requested_at = random_timestamp()
        pickup_at = add_random_offset(requested_at)
        driver_id = random_id(size // 18)
        return (
            trip(
                random_id(size),
                rider_id=choice([random_id(size // 10), driver_id]),
                driver_id=driver_id,
                city_id=random_id(6),
                vehicle_id=random_category(
                    f"v{choice([driver_id, driver_id, driver_id, driver_id // 2 * 2 + 2])}"
                ),
                requested_at=requested_at,
                pickup_at=pickup_at,
                dropoff_at=add_random_offset(
                    choice([pickup_at, pickup_at, pickup_at, requested_at])
                ),
                status=random_category(
                    "completed", "completed", "completed", "cancelled", "no_show"
                ),
                estimated_fare=random_amount(),
                actual_fare=random_amount(),
                surge_multiplier=choice([None, 0, 1, 1, 1.01, 2, 2.01, 10, 10.01]),
                payment_method=random_category("card", "wallet", "cash"),
                is_corporate=choice([True, False]),
                created_at=random_timestamp(),
                updated_at=random_timestamp(),
            ),
            requested_at,
        )

    def make_payment():
        trip_row = choice(tables["trips_raw"])
        dropoff_at = trip_row["dropoff_at"] or random_timestamp()
        created_at = dropoff_at + choice([1, 1, -1]) * timedelta(
            seconds=choice(OFFSETS_SECONDS)
        )
        return (
            payment(
                random_id(size * 2),
                trip_row["trip_id"] if rng.random() < 0.95 else random_id(size * 2),
                payment_status=random_category("success", "success", "failed"),
                payment_provider=random_category("stripe", "paypal"),
                amount=choice([trip_row["actual_fare"], random_amount()]),
                fee=choice([0, 0.3, 0.3, 12]),
                currency=random_category("GBP", "GBP", "EUR"),
                created_at=created_at,
            ),
            created_at,
        )

    def make_event():
        event_time = datetime(1970, 1, 1) if rng.random() < 0.03 else random_timestamp()
        status = random_category("online", "offline")
        driver_id = random_id(size // 18)
        return (
            event(
                random_id(size * 2),
                status,
                driver_id=driver_id,
                event_timestamp=event_time,
            ),
            event_time,
        )

    def generate_rows(row_factory, count):
        rows = []
        for load_seq in rng.sample(range(count), count):
            row, event_time = row_factory()
            row = {
                name: None if rng.random() < 0.025 else value
                for name, value in row.items()
            }
            sync_base = choice(
                [event_time, event_time.replace(minute=0, second=0, microsecond=0)]
            )
            row |= {
                "load_seq": load_seq,
                "synced_at": sync_base + timedelta(hours=choice(DELAYS_HOURS)),
            }
            rows += [row] * choice([1] * 9 + [3])
        rng.shuffle(rows)
        return rows

    tables = {
        "cities_raw": generate_rows(make_city, 20),
        "drivers_raw": generate_rows(make_driver, size // 3),
        "riders_raw": generate_rows(make_rider, size // 4),
        "trips_raw": generate_rows(make_trip, size * 2),
        "driver_status_events_raw": generate_rows(make_event, size * 3),
    }
    tables["payments_raw"] = generate_rows(make_payment, size * 3)
    return tables
