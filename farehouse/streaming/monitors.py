"""Streaming windowed aggregates that count each trip or payment once, using its first arrival.

An ID may reappear weeks later with a different event time, which watermark-based deduplication
would count twice. First arrivals are therefore stored in a table rather than in streaming state.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.money import AMOUNT_TYPE, sum_amounts
from farehouse.functions.rides import is_completed, is_failed_payment
from farehouse.functions.times import HOUR, QUARTER_HOUR, floor_to_period, interval
from farehouse.incremental.staging_log import StagingLog
from farehouse.operators.joins import union_all
from farehouse.operators.keys import KeySet
from farehouse.sources.raw import PAYMENTS, TRIPS
from farehouse.sources.warehouse import Destination, open_warehouse
from farehouse.streaming.feed import CATCH_UP, FeedConfig

ARRIVAL_ORDER = ("synced_at", "load_seq")
MAX_DELAY = 48 * HOUR

# Time comes first in these keys, so that a lookup can skip the files of past periods.
CITY_HOUR_KEY = ["hour_start", "city_id"]
PROVIDER_PERIOD_KEY = ["period_start", "payment_provider"]


def is_on_time(event_time_col: str) -> Column:
    """Return whether a row was synced no later than ``MAX_DELAY`` after its event time."""
    return F.col("synced_at") - F.col(event_time_col) <= interval(MAX_DELAY)


def aggregate_hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trip metrics by city and ``hour_start``."""
    return trips.groupBy("city_id", "hour_start").agg(
        F.count("*").alias("requests"),
        F.count_if(is_completed()).alias("completed_trips"),
        sum_amounts("actual_fare", where=is_completed()).alias("gross_revenue"),
        F.max("surge_multiplier").cast(AMOUNT_TYPE).alias("max_surge"),
    )


def compute_sliding_counts(payment_entries: DataFrame) -> DataFrame:
    """Compute signed count deltas per one-hour sliding window from payment log entries.

    Entries are pre-aggregated into 15-minute buckets, and each bucket is exploded into its four
    overlapping windows.
    """
    sign = F.col("sign")
    slide = interval(QUARTER_HOUR)
    window_starts = [
        F.col("quarter") - slide * offset for offset in range(HOUR // QUARTER_HOUR)
    ]
    return (
        payment_entries.groupBy(
            "payment_provider",
            floor_to_period("created_at", QUARTER_HOUR).alias("quarter"),
        )
        .agg(
            F.sum(sign).alias("attempts"),
            F.sum(F.when(is_failed_payment(), sign).otherwise(0)).alias("failures"),
        )
        .withColumn("period_start", F.explode(F.array(*window_starts)))
    )


def compute_failure_rates(counts: DataFrame) -> DataFrame:
    """Sum partial counts into failure rates per provider and window, dropping empty windows."""
    return (
        counts.groupBy("payment_provider", "period_start")
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
        .filter(F.col("attempts") > 0)
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def stream_city_hourly_demand(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
) -> DataFrame:
    """Maintain request counts, completions, revenue and peak surge per city and hour.

    Rows synced more than 48 hours after their request are ignored. An hour appears in
    ``live.city_hourly_demand`` with its first trip and is recomputed as more arrive.
    """
    demand = open_warehouse(spark, warehouse).table("live", "city_hourly_demand")
    first_arrivals = StagingLog.of(demand, TRIPS, ARRIVAL_ORDER)

    def update_demand(batch_df: DataFrame, notes: Mapping) -> None:
        entries = first_arrivals.take_in(batch_df)
        trips = (
            first_arrivals.staged(KeySet(entries.select(CITY_HOUR_KEY)))
            if demand.exists
            else entries
        )
        demand.merge(
            aggregate_hourly_demand(trips), CITY_HOUR_KEY, notes, scope=entries
        )

    requests = (
        feed.read(spark, source, TRIPS)
        .filter(is_on_time("requested_at"))
        .withColumn("hour_start", floor_to_period("requested_at", HOUR))
        .select(
            "trip_id",
            *ARRIVAL_ORDER,
            *CITY_HOUR_KEY,
            "status",
            "actual_fare",
            "surge_multiplier"
        )
    )
    feed.run(requests, demand, update_demand)
    return demand.read()


def stream_provider_failure_rates(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
) -> DataFrame:
    """Track provider failure rates in one-hour windows sliding by 15 minutes, to detect outages.

    Rows synced more than 48 hours after their attempt are ignored. A window appears in
    ``live.provider_failure_rates`` with its first attempt and is updated as more arrive.
    """
    rates = open_warehouse(spark, warehouse).table("live", "provider_failure_rates")
    first_arrivals = StagingLog.of(rates, PAYMENTS, ARRIVAL_ORDER)

    def update_rates(batch_df: DataFrame, notes: Mapping) -> None:
        deltas = compute_sliding_counts(first_arrivals.take_in(batch_df))
        existing = (
            [rates.matching(deltas.select(PROVIDER_PERIOD_KEY))] if rates.exists else []
        )
        updated_rates = compute_failure_rates(union_all([deltas, *existing]))
        rates.merge(updated_rates, PROVIDER_PERIOD_KEY, notes, scope=deltas)

    attempts = (
        feed.read(spark, source, PAYMENTS)
        .filter(is_on_time("created_at"))
        .select(
            "payment_id",
            *ARRIVAL_ORDER,
            "payment_provider",
            "payment_status",
            "created_at"
        )
    )
    feed.run(attempts, rates, update_rates)
    return rates.read()
