"""Incremental maintenance of the trip tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import RUN_CUTOFFS
from farehouse.incremental.progress import merge_changed_rows, plan_next_run
from farehouse.incremental.staging_log import StagingLog
from farehouse.models.marts import build_trip_facts
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import cast_to_staged_types, filter_valid_keys
from farehouse.operators.concurrency import run_concurrently
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.keys import KeySet
from farehouse.sources.raw import PAYMENTS, TRIPS
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, open_warehouse

# Sort key for the versions of a trip: the highest is the latest, and nulls sort lowest.
VERSION_ORDER = ("updated_at", "load_seq")


def recompute_affected_facts(
    target: Table, new_trips: DataFrame, new_payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the IDs of the trips that new raw rows may affect, and their recomputed fact rows.

    Also writes the new rows to the staging logs of ``target``. A trip ID has no fact row if only
    its payments have arrived so far.
    """
    trip_log = StagingLog.of(target, TRIPS)
    payment_log = StagingLog.of(target, PAYMENTS)
    trips, payments = run_concurrently(
        target.spark,
        lambda: trip_log.take_in(new_trips),
        lambda: payment_log.take_in(new_payments),
    )
    trip_ids = filter_valid_keys(
        trips.select("trip_id").union(payments.select("trip_id")), TRIPS
    )
    # On the initial load, the batch already contains every staged row, so no lookup is needed.
    if target.exists:
        affected_keys = KeySet(trip_ids)
        trips = trip_log.staged(affected_keys)
        payments = payment_log.staged(affected_keys)
    return trip_ids, build_trip_facts(
        cast_to_staged_types(trips, TRIPS), cast_to_staged_types(payments, PAYMENTS)
    )


def get_latest_trip_states(new_trips: DataFrame, target: Table) -> DataFrame:
    """Return the latest version, new or stored, and total delivery count of each incoming trip.

    Duplicates of a delivery share a sync and arrive in the same run, so the distinct counts are
    additive across runs.
    """
    valid_trips = filter_valid_keys(new_trips, TRIPS)
    latest_trips = get_first_per_key(
        valid_trips, ["trip_id"], [F.desc(name) for name in VERSION_ORDER]
    )
    delivery_counts = valid_trips.groupBy("trip_id").agg(
        F.count_distinct("load_seq").alias("deliveries")
    )
    states = cast_to_staged_types(
        latest_trips.join(delivery_counts, "trip_id"), TRIPS, "load_seq", "deliveries"
    )
    if not target.exists:
        return states
    latest_version = F.max_by(
        F.struct(*TRIPS.columns, "load_seq"), F.struct(*VERSION_ORDER)
    )
    return (
        states.unionByName(target.matching(valid_trips.select("trip_id")))
        .groupBy("trip_id")
        .agg(latest_version.alias("later"), F.sum("deliveries").alias("deliveries"))
        .select("later.*", "deliveries")
    )


def facts_trips_incremental_merge(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cuts: Sequence[datetime | None] = RUN_CUTOFFS,
) -> DataFrame:
    """Keep the fact table equal to a full rebuild by recomputing only the affected trips.

    A late-arriving payment updates its existing trip, and an early one stays staged until its
    trip arrives. A row that supersedes a payment updates both the previous and the new trip.
    Writes to ``incremental.facts_trips_current``.
    """
    target = open_warehouse(spark, warehouse).table(
        "incremental", "facts_trips_current"
    )
    tables = Tables(spark, source)
    for cutoff in cuts:
        if run := plan_next_run(
            target, cutoff, trips=tables[TRIPS.name], payments=tables[PAYMENTS.name]
        ):
            trip_ids, facts = recompute_affected_facts(
                target, run.new_rows["trips"], run.new_rows["payments"]
            )
            merge_changed_rows(target, facts, trip_ids, run)
    return target.read()


def trips_latest_state_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cuts: Sequence[datetime | None] = RUN_CUTOFFS,
) -> DataFrame:
    """Upsert the latest version of each trip, including the corrections that staging ignores.

    A late-arriving older version never overwrites a newer one. ``deliveries`` counts how often
    the trip was sent, excluding retried writes. Writes to ``incremental.trips_latest``.
    """
    target = open_warehouse(spark, warehouse).table("incremental", "trips_latest")
    trips = Tables(spark, source)[TRIPS.name]
    for cutoff in cuts:
        if run := plan_next_run(target, cutoff, trips=trips):
            target.merge(
                get_latest_trip_states(run.new_rows["trips"], target),
                ["trip_id"],
                run.notes,
            )
    return target.read().drop("load_seq")
