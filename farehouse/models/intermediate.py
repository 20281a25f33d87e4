"""Intermediate-layer business logic: trip durations, revenue, fraud flags and lifetime metrics.

Amounts are summed without currency conversion because no exchange rates are available. Trips and
payments are always aggregated before joining to avoid skew from hot driver, rider or trip keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import yes_no_flag
from farehouse.functions.money import mean_from_total, zero_if_null
from farehouse.functions.rides import (
    EXTREME_SURGE_THRESHOLD,
    is_completed,
    is_extreme_surge,
    is_failed_payment,
    net_amount,
    is_successful_payment,
    trip_duration_minutes,
)


def trip_measures(
    trips: DataFrame, surge_threshold: float = EXTREME_SURGE_THRESHOLD
) -> DataFrame:
    """Add the duration, corporate flag and extreme surge flag to staged trips."""
    return trips.select(
        "*",
        trip_duration_minutes().alias("trip_duration_minutes"),
        yes_no_flag(F.col("is_corporate")).alias("corporate_trip_flag"),
        yes_no_flag(is_extreme_surge(surge_threshold)).alias("extreme_surge_flag"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate staged payments by ``trip_id``. A retry also sets the duplicate flag."""
    return payments.groupBy("trip_id").agg(
        F.sum(F.when(is_successful_payment(), net_amount()).otherwise(0)).alias(
            "net_revenue"
        ),
        F.count_if(is_successful_payment()).alias("successful_payments"),
        F.count_if(is_failed_payment()).alias("failed_payments"),
        yes_no_flag(F.count("*") > 1).alias("duplicate_payment_flag"),
    )


def enrich_trips(trips: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join payment totals to trips and flag completed trips whose payments never succeeded.

    Trips without payments have null totals and are not flagged; the staging checks report them.
    Within a single query plan, the join reuses the partitioning from staging and aggregation.
    Inputs read from storage lose that partitioning and are shuffled again.
    """
    failed_payment_flag = yes_no_flag(
        is_completed() & (F.col("successful_payments") == 0)
    )
    with_totals = trips.join(totals, "trip_id", "left")
    return with_totals.withColumn(
        "failed_payment_on_completed_trip", failed_payment_flag
    )


def driver_metrics(drivers: DataFrame, enriched_trips: DataFrame) -> DataFrame:
    """Return staged drivers with lifetime metrics from their completed trips."""
    return build_driver_metrics_from_totals(
        drivers, aggregate_driver_totals(enriched_trips)
    )


def aggregate_driver_totals(enriched_trips: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate completed trips by driver and any additional ``group_cols``."""
    return (
        enriched_trips.filter(is_completed())
        .groupBy(*group_cols, "driver_id")
        .agg(
            F.count("*").alias("trips"),
            F.count("actual_fare").alias("fares"),
            F.sum("actual_fare").alias("gross"),
            F.sum("net_revenue").alias("net"),
            F.min("requested_at").alias("first_trip_at"),
            F.max("requested_at").alias("last_trip_at"),
        )
    )


def build_driver_metrics_from_totals(
    drivers: DataFrame, totals: DataFrame
) -> DataFrame:
    """Roll up partial totals into lifetime metrics and join them to staged drivers."""
    lifetime_totals = totals.groupBy("driver_id").agg(
        *(F.sum(name).alias(name) for name in ("trips", "fares", "gross", "net")),
        F.min("first_trip_at").alias("first_trip_at"),
        F.max("last_trip_at").alias("last_trip_at"),
    )
    return drivers.join(lifetime_totals, "driver_id", "left").select(
        "driver_id",
        "city_id",
        "driver_status",
        "rating",
        "vehicle_id",
        "onboarding_date",
        "created_at",
        "updated_at",
        F.zeroifnull("trips").alias("driver_lifetime_trips"),
        F.zeroifnull(mean_from_total(zero_if_null("gross"), "fares")).alias(
            "avg_trip_value"
        ),
        zero_if_null("gross").alias("gross_revenue"),
        zero_if_null("net").alias("net_revenue"),
        "first_trip_at",
        "last_trip_at",
    )


def rider_metrics(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Return staged riders with lifetime metrics from their completed trips."""
    return build_rider_metrics_from_city_totals(riders, aggregate_rider_totals(trips))


def aggregate_rider_totals(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate completed trips by rider, city and any additional ``group_cols``."""
    return (
        trips.filter(is_completed())
        .groupBy(*group_cols, "rider_id", "city_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("actual_fare").alias("fares"),
            F.max("requested_at").alias("last_ride_at"),
        )
    )


def build_rider_metrics_from_city_totals(
    riders: DataFrame, city_totals: DataFrame
) -> DataFrame:
    """Roll up per-city totals into lifetime metrics and join them to staged riders.

    Riders without completed trips get a lifetime value and trip count of 0, but a null city count.
    """
    lifetime_totals = city_totals.groupBy("rider_id").agg(
        F.sum("fares").alias("fares"),
        F.sum("trips").alias("trips"),
        F.count("city_id").alias("count_cities_visited"),
        F.max("last_ride_at").alias("last_ride_date"),
    )
    return riders.join(lifetime_totals, "rider_id", "left").select(
        *riders.columns,
        zero_if_null("fares").alias("rider_lifetime_value"),
        F.zeroifnull("trips").alias("rider_total_trips"),
        "count_cities_visited",
        "last_ride_date",
    )
