"""Alerts for completed trips that are not paid within an hour of dropoff.

The latest payment sync time is the high-water mark: a trip becomes overdue once no on-time payment
can still arrive. Successful payments are stored and looked up by trip, so files may arrive in any
order. A delayed trip still matches its payment, and a delayed payment retracts its trip's alert.

A stream-stream join would pair every row of a trip with every one of its payments in one task,
and could not finalize the trips that are still pending when the input ends.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import is_true, explode_structs, make_struct
from farehouse.functions.rides import is_completed, is_successful_payment
from farehouse.functions.times import HOUR, floor_to_period, interval, timestamp
from farehouse.operators.joins import lookup_join, union_all
from farehouse.operators.keys import KeySet, cluster_by_range
from farehouse.sources.raw import PAYMENTS, TRIPS, RawTable
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, open_warehouse
from farehouse.streaming.feed import CATCH_UP, FeedConfig
from farehouse.streaming.monitors import MAX_DELAY, is_on_time

GRACE_PERIOD = HOUR
ALERT_KEY = ["trip_id", "dropoff_at"]
TRIP_TIME_KEY = ["trip_id", "time"]


def mark_paid(dropoffs: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``is_paid``: whether the trip was paid within the grace period before or after ``time``.

    Payments are grouped into time buckets of twice the grace period, so the match window spans the
    end of one bucket and the start of the next. Checking only the last payment in the former and
    the first in the latter avoids a many-to-many join between a trip's rows and its payments.
    """
    event_time = F.col("time")
    bucket_size = 2 * GRACE_PERIOD
    bucket_start = floor_to_period(event_time, bucket_size)
    buckets = explode_structs(
        make_struct(slot=bucket_start, is_inside=F.lit(True)),
        make_struct(slot=bucket_start - interval(bucket_size), is_inside=F.lit(False)),
    )
    payment_bounds = (
        payments.select("trip_id", "time", buckets)
        .groupBy("trip_id", "slot")
        .agg(
            F.max(F.when(F.col("is_inside"), event_time)).alias("last_in_slot"),
            F.min(F.when(~F.col("is_inside"), event_time)).alias("first_in_next"),
        )
    )
    window_start = event_time - interval(GRACE_PERIOD)
    due_at = event_time + interval(GRACE_PERIOD)
    is_paid = is_true(
        (F.col("last_in_slot") >= window_start) | (F.col("first_in_next") <= due_at)
    )
    bucketed = dropoffs.withColumn("slot", floor_to_period(window_start, bucket_size))
    joined = lookup_join(bucketed, payment_bounds, ["trip_id", "slot"])
    return joined.select(*dropoffs.columns, is_paid.alias("is_paid"))


def stream_unpaid_trip_alerts(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
    end_of_input: bool = True,
) -> DataFrame:
    """Write an alert for each completed trip that is not paid within an hour of its dropoff.

    Rows synced more than 48 hours after their event time are ignored, and alerts are written to
    ``live.unpaid_trip_alerts`` once that delay has elapsed. With ``end_of_input``, trips still
    pending when the stream stops also raise alerts; scheduled catch-up runs must disable it, as
    the CLI does. If more input does arrive, matching payments retract those alerts.
    """
    alerts = open_warehouse(spark, warehouse).table("live", "unpaid_trip_alerts")
    dropoffs = _normalize_stream(
        feed.read(spark, source, TRIPS), TRIPS, "dropoff_at", is_completed()
    )
    payments = _normalize_stream(
        feed.read(spark, source, PAYMENTS),
        PAYMENTS,
        "created_at",
        is_successful_payment(),
    )
    feed.run(
        dropoffs.union(payments),
        alerts,
        lambda batch_df, notes: _update_alerts(alerts, batch_df, notes),
    )
    if end_of_input:
        alerts.merge(_to_alerts(alerts.companion("waiting_trips").read()), ALERT_KEY)
    return alerts.read()


def _normalize_stream(
    df: DataFrame, table: RawTable, time_col: str, condition: Column
) -> DataFrame:
    """Project a trip or payment stream onto a common schema.

    Ineligible rows are kept with a null ``time`` so they can still advance the high-water mark.
    """
    has_valid_ids = (F.col(table.key) >= 0) & (F.col("trip_id") >= 0)
    return df.select(
        F.lit(table.name).alias("side"),
        "synced_at",
        "trip_id",
        F.when(has_valid_ids & condition & is_on_time(time_col), F.col(time_col)).alias(
            "time"
        ),
    )


def _update_alerts(alerts: Table, batch_df: DataFrame, notes: Mapping) -> None:
    """Evaluate trips that are new, newly paid or newly overdue, leaving the rest unchanged."""
    pending = alerts.companion("waiting_trips")
    payments = alerts.companion("payments")
    batch_df = materialize(batch_df)
    # As a string, the high-water mark sorts chronologically and can be serialized in the notes.
    max_synced_at = (
        batch_df.filter(F.col("side") == PAYMENTS.name)
        .agg(F.max("synced_at"))
        .first()[0]
    )
    high_water_mark = max(
        str(max_synced_at or datetime.min), alerts.notes.get("clock", "")
    )
    is_overdue = F.col("time") < timestamp(high_water_mark) - interval(
        GRACE_PERIOD + MAX_DELAY
    )

    def get_events(table: RawTable) -> DataFrame:
        return (
            batch_df.filter(F.col("side") == table.name)
            .select(TRIP_TIME_KEY)
            .dropna()
            .distinct()
        )

    dropoffs = get_events(TRIPS)
    payments_df = payments.append(cluster_by_range(get_events(PAYMENTS), "trip_id"))
    if alerts.exists:
        pending_df = pending.read()
        unpaid = pending_df.union(alerts.read().select(ALERT_KEY))
        newly_paid = KeySet(payments_df.select("trip_id")).select_from(unpaid)
        affected_trips = union_all(
            [dropoffs, newly_paid, pending_df.filter(is_overdue)]
        )
        dropoffs = materialize(affected_trips.distinct())
        payments_df = payments.matching(dropoffs.select("trip_id"))

    evaluated = materialize(mark_paid(dropoffs, payments_df))
    is_paid = F.col("is_paid")
    is_pending = ~is_paid & ~is_overdue
    pending.merge(
        evaluated.filter(is_pending).drop("is_paid"), TRIP_TIME_KEY, scope=evaluated
    )
    resolved = evaluated.filter(~is_pending)
    new_alerts = _to_alerts(resolved.filter(~is_paid))
    alerts.merge(
        new_alerts,
        ALERT_KEY,
        {**notes, "clock": high_water_mark},
        scope=_to_alerts(resolved),
    )


def _to_alerts(dropoffs: DataFrame) -> DataFrame:
    dropoff_at = F.col("time")
    due_at = dropoff_at + interval(GRACE_PERIOD)
    return dropoffs.select(
        "trip_id", dropoff_at.alias("dropoff_at"), due_at.alias("due_at")
    )
