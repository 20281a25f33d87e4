"""Business rules shared by all models and reports.

Statuses must match exactly, so 'Completed' is not 'completed'; the data tests report such values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.columns import any_of
from farehouse.functions.times import minutes_between

EXTREME_SURGE_THRESHOLD = 10
FRAUD_FLAGS = (
    "duplicate_payment_flag",
    "failed_payment_on_completed_trip",
    "extreme_surge_flag",
)


def is_completed() -> Column:
    """Return whether a trip was completed."""
    return F.col("status") == "completed"


def is_cancelled_or_no_show() -> Column:
    """Return whether a trip was cancelled or its rider was a no-show."""
    return F.col("status").isin("cancelled", "no_show")


def trip_duration_minutes() -> Column:
    """Return the whole minutes from pickup to dropoff; null if either is null."""
    return minutes_between("pickup_at", "dropoff_at")


def is_extreme_surge(threshold: float = EXTREME_SURGE_THRESHOLD) -> Column:
    """Return whether a trip's surge multiplier exceeds ``threshold``."""
    return F.col("surge_multiplier") > threshold


def has_fraud_flag() -> Column:
    """Return whether an enriched trip has any fraud flag set. Never null."""
    return any_of(F.col(name).eqNullSafe("Y") for name in FRAUD_FLAGS)


def is_successful_payment() -> Column:
    """Return whether a payment attempt succeeded."""
    return F.col("payment_status") == "success"


def is_failed_payment() -> Column:
    """Return whether a payment attempt failed."""
    return F.col("payment_status") == "failed"


def net_amount() -> Column:
    """Return the payment amount net of the provider's fee."""
    return F.col("amount") - F.col("fee")


def is_online_event() -> Column:
    """Return whether a status event marks the driver as online."""
    return F.col("status") == "online"


def is_offline_event() -> Column:
    """Return whether a status event marks the driver as offline."""
    return F.col("status") == "offline"


def is_valid_status_event() -> Column:
    """Return whether an event has an online or offline status, a driver id and a timestamp."""
    return (
        (is_online_event() | is_offline_event())
        & F.isnotnull("driver_id")
        & F.isnotnull("event_timestamp")
    )
