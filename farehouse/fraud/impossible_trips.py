"""Checks for completed trips whose driver was offline, suspended or on another trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import is_true, make_struct
from farehouse.functions.money import sum_amounts
from farehouse.functions.rides import (
    is_completed,
    is_online_event,
    is_valid_status_event,
)
from farehouse.functions.times import seconds_between
from farehouse.history.drivers import build_driver_versions
from farehouse.models.registry import Source, Tables
from farehouse.operators.timeline import (
    FirstAfter,
    MaxBefore,
    LastBefore,
    as_of_join,
    add_window_measures,
)


def find_offline_pickups(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Find completed trips whose driver was offline or had no status event as of pickup."""
    pickups = trips.filter(
        is_completed() & F.isnotnull("driver_id") & F.isnotnull("pickup_at")
    )
    with_last_event = as_of_join(
        pickups.select("trip_id", "driver_id", "pickup_at"),
        events.filter(is_valid_status_event()),
        "driver_id",
        row_order=("pickup_at", "trip_id"),
        state_order=("event_timestamp", "event_id"),
    )
    return with_last_event.filter(~is_true(is_online_event())).select(
        "trip_id",
        "driver_id",
        "pickup_at",
        F.coalesce("status", F.lit("no_event")).alias("finding"),
        F.col("event_id").alias("last_event_id"),
        F.col("event_timestamp").alias("last_event_at"),
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find completed trips that start before an earlier trip by the same driver ends.

    Only the earlier trip that ends last matters, so a running maximum replaces a self-join.
    """
    pickup_at = F.col("pickup_at")
    busy_until = F.col("other.dropoff_at")
    valid_trips = trips.filter(
        is_completed() & F.isnotnull("driver_id") & (pickup_at < F.col("dropoff_at"))
    )
    # Invert the id so that the maximum breaks ties on dropoff time by lowest trip id.
    dropoff_sort_key = make_struct(
        dropoff_at="dropoff_at", inverted_id=F.bitwise_not("trip_id")
    )
    with_prior_trip = add_window_measures(
        valid_trips.select("trip_id", "driver_id", "pickup_at", "dropoff_at"),
        "driver_id",
        ["pickup_at", "trip_id"],
        other=MaxBefore(dropoff_sort_key),
    )
    return with_prior_trip.filter(pickup_at < busy_until).select(
        "trip_id",
        "driver_id",
        "pickup_at",
        F.bitwise_not("other.inverted_id").alias("other_trip_id"),
        busy_until.alias("busy_until"),
        seconds_between(pickup_at, F.least("dropoff_at", busy_until)).alias(
            "overlap_seconds"
        ),
    )


def get_suspension_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive suspended versions into periods; ``lifted_at`` is null if ongoing."""
    is_suspended = is_true(F.col("driver_status") == "suspended")
    with_transitions = add_window_measures(
        versions.select("driver_id", "valid_from", "driver_status"),
        "driver_id",
        ["valid_from"],
        was_suspended=LastBefore(is_suspended),
        lifted_at=FirstAfter(F.when(~is_suspended, F.col("valid_from"))),
    )
    period_starts = with_transitions.filter(
        is_suspended & ~is_true(F.col("was_suspended"))
    )
    return period_starts.select(
        "driver_id", F.col("valid_from").alias("suspended_at"), "lifted_at"
    )


def find_suspensions_with_trips(suspensions: DataFrame, trips: DataFrame) -> DataFrame:
    """Find suspensions during which completed trips were requested, with trip count and revenue."""
    with_last_suspension = as_of_join(
        trips.filter(is_completed()).select(
            "trip_id", "driver_id", "requested_at", "actual_fare"
        ),
        suspensions,
        "driver_id",
        row_order=("requested_at", "trip_id"),
        state_order=("suspended_at", F.lit(0)),
    )
    was_lifted = is_true(F.col("lifted_at") <= F.col("requested_at"))
    return (
        with_last_suspension.filter(F.isnotnull("suspended_at") & ~was_lifted)
        .groupBy(*suspensions.columns)
        .agg(
            F.count("*").alias("completed_trips"),
            sum_amounts("actual_fare").alias("gross_revenue"),
        )
    )


def trips_while_offline(spark: SparkSession, source: Source) -> DataFrame:
    """List the completed trips whose driver was not online at pickup.

    ``finding`` is 'offline' after an offline event, and 'no_event' if there was no prior event.
    """
    tables = Tables(spark, source)
    return find_offline_pickups(tables["stg_trips"], tables["stg_driver_status_events"])


def overlapping_driver_trips(spark: SparkSession, source: Source) -> DataFrame:
    """List the completed trips that began while their driver was still on another one.

    Overlaps suggest fake trips or a shared account. Back-to-back trips do not count as overlaps.
    """
    return find_overlapping_trips(Tables(spark, source)["stg_trips"])


def trips_while_suspended(spark: SparkSession, source: Source) -> DataFrame:
    """List the suspensions during which the driver kept taking trips, with count and revenue.

    A trip counts if it was requested during the suspension, so one already in progress does not.
    """
    tables = Tables(spark, source)
    return find_suspensions_with_trips(
        get_suspension_periods(build_driver_versions(tables["drivers_raw"])),
        tables["stg_trips"],
    )
