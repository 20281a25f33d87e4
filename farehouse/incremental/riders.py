"""Incremental maintenance of the rider dimension.

Most active riders change every day, so recomputing them from their trips would cost as much as a
full rebuild. Totals are stored per rider and city instead, and each run adds its new trips and
retracts the ones they supersede.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import RUN_CUTOFFS
from farehouse.functions.columns import is_true
from farehouse.functions.money import sum_amounts
from farehouse.functions.rides import is_completed
from farehouse.incremental.progress import (
    IncrementalRun,
    merge_changed_rows,
    plan_next_run,
)
from farehouse.incremental.staging_log import StagingLog
from farehouse.models.intermediate import build_rider_metrics_from_city_totals
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import cast_to_staged_types, filter_valid_keys
from farehouse.operators.concurrency import run_concurrently
from farehouse.operators.joins import union_all
from farehouse.operators.keys import KeySet
from farehouse.sources.raw import RIDERS, TRIPS
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, open_warehouse

RIDER_CITY_KEY = ["rider_id", "city_id"]
TOTALS_COLUMNS = [*RIDER_CITY_KEY, "trips", "fares", "last_ride_at"]
TRIP_COLUMNS = ["trip_id", *RIDER_CITY_KEY, "status", "actual_fare", "requested_at"]


def merge_riders(target: Table, run: IncrementalRun) -> None:
    """Upsert the riders affected by a run's new rider and trip rows."""
    rider_log = StagingLog.of(target, RIDERS)
    trip_log = StagingLog.of(target, TRIPS)
    riders, trips = run_concurrently(
        target.spark,
        lambda: rider_log.take_in(run.new_rows["riders"]),
        lambda: trip_log.take_in(
            run.new_rows["trips"].select(*TRIP_COLUMNS, *trip_log.order)
        ),
    )
    rider_ids = filter_valid_keys(
        riders.select("rider_id").union(trips.select("rider_id")), RIDERS
    )
    totals_table = target.companion("totals_per_city")
    city_totals = _compute_deltas(trips)
    if target.exists:
        affected_keys = KeySet(rider_ids)
        riders = rider_log.staged(affected_keys)
        city_totals = _apply_deltas(
            affected_keys.select_from(totals_table.read()), city_totals, trip_log
        )
    city_totals = totals_table.merge(
        city_totals.select(TOTALS_COLUMNS), ["rider_id"], scope=rider_ids
    )
    merge_changed_rows(
        target,
        build_rider_metrics_from_city_totals(
            cast_to_staged_types(riders, RIDERS), city_totals
        ),
        rider_ids,
        run,
    )


def dim_riders_incremental_merge(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cuts: Sequence[datetime | None] = RUN_CUTOFFS,
) -> DataFrame:
    """Keep the rider dimension equal to a full rebuild by updating only the affected riders.

    Redelivered trips are counted once, and late-arriving riders are matched to their earlier
    trips. Writes to ``incremental.dim_riders_current``.
    """
    target = open_warehouse(spark, warehouse).table("incremental", "dim_riders_current")
    tables = Tables(spark, source)
    for cutoff in cuts:
        if run := plan_next_run(
            target, cutoff, riders=tables[RIDERS.name], trips=tables[TRIPS.name]
        ):
            merge_riders(target, run)
    return target.read()


def _compute_deltas(trip_entries: DataFrame) -> DataFrame:
    """Aggregate trip log entries into signed deltas to the totals per rider and city."""
    sign = F.col("sign")
    requested_at = F.col("requested_at")
    return (
        filter_valid_keys(trip_entries.filter(is_completed()), RIDERS)
        .groupBy(*RIDER_CITY_KEY)
        .agg(
            F.sum(sign).alias("trips"),
            sum_amounts(sign * F.col("actual_fare")).alias("fares"),
            F.max(F.when(sign > 0, requested_at)).alias("last_ride_at"),
            F.max(F.when(sign < 0, requested_at)).alias("last_taken_back"),
        )
    )


def _apply_deltas(
    stored_totals: DataFrame, deltas: DataFrame, trip_log: StagingLog
) -> DataFrame:
    """Apply deltas to the stored totals, dropping rider-city pairs with no remaining trips.

    A maximum cannot be retracted incrementally. In the rare case that the latest ride is
    retracted, the totals for that rider and city are recomputed from the staged trips.
    """
    updated_totals = materialize(
        union_all([stored_totals, deltas])
        .groupBy(*RIDER_CITY_KEY)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("fares").alias("fares"),
            F.max("last_ride_at").alias("last_ride_at"),
            F.max("last_taken_back").alias("last_taken_back"),
        )
        .filter(F.col("trips") > 0)
    )
    last_ride_retracted = is_true(F.col("last_taken_back") >= F.col("last_ride_at"))
    keys_to_recompute = updated_totals.filter(last_ride_retracted).select(
        RIDER_CITY_KEY
    )
    if keys_to_recompute.isEmpty():
        return updated_totals
    recomputed_totals = _compute_deltas(trip_log.staged(KeySet(keys_to_recompute)))
    return updated_totals.filter(~last_ride_retracted).unionByName(recomputed_totals)
