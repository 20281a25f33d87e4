"""Reports on late-arriving data and on source corrections that the warehouse misses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import make_struct
from farehouse.functions.money import AMOUNT_TYPE, subtract_totals, zero_if_null
from farehouse.functions.rides import is_completed
from farehouse.functions.times import HOUR, interval
from farehouse.incremental.trips import VERSION_ORDER
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import filter_valid_keys
from farehouse.operators.joins import union_all
from farehouse.sources.raw import PAYMENTS, STATUS_EVENTS, TRIPS, RawTable

DELAY_BOUNDS_HOURS = (1, 2, 6, 24, 48, 72, 168, 720)


def compute_delay_histogram(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Return the row count and cumulative share for each sync delay bucket.

    ``within_hours`` is the bucket's upper bound, or null for delays beyond the largest bound.
    """
    delay = F.col("synced_at") - F.col(table.time_column)
    bounds = [
        F.when(delay <= interval(hours * HOUR), hours) for hours in DELAY_BOUNDS_HOURS
    ]
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(
        table_window.orderBy(F.asc_nulls_last("within_hours"))
    )
    return (
        raw_df.filter(F.isnotnull(table.time_column))
        .groupBy(
            F.lit(table.name).alias("table_name"),
            F.coalesce(*bounds).alias("within_hours"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("row_count").over(table_window)
        )
    )


def find_corrected_trips(raw_trips: DataFrame) -> DataFrame:
    """Return trips whose latest version differs from the staged one in rider, status or fare."""
    version = make_struct(
        rider_id="rider_id",
        status="status",
        fare="actual_fare",
        gross=F.when(is_completed(), F.col("actual_fare")),
    )

    def flatten_version(prefix: str) -> list[Column]:
        return [
            F.col(f"{prefix}.rider_id").alias(f"{prefix}_rider_id"),
            F.col(f"{prefix}.status").alias(f"{prefix}_status"),
            F.col(f"{prefix}.fare").cast(AMOUNT_TYPE).alias(f"{prefix}_fare"),
        ]

    gross_change = subtract_totals(
        zero_if_null("latest.gross"), zero_if_null("staged.gross")
    )
    return (
        filter_valid_keys(raw_trips, TRIPS)
        .groupBy("trip_id")
        .agg(
            F.min_by(version, F.struct(*TRIPS.staging_order)).alias("staged"),
            F.max_by(version, F.struct(*VERSION_ORDER)).alias("latest"),
        )
        .filter(F.col("staged") != F.col("latest"))
        .select(
            "trip_id",
            *flatten_version("staged"),
            *flatten_version("latest"),
            gross_change.alias("gross_change"),
        )
    )


def sync_delay_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of sync delays, in hours, for raw trips, payments and status events.

    Delay is measured from a row's creation or event time to its sync time, and redeliveries are
    counted. This shows how much data a merge's lookback window or a live monitor's lateness
    threshold would miss.
    """
    tables = Tables(spark, source)
    return union_all(
        compute_delay_histogram(tables[table.name], table)
        for table in (TRIPS, PAYMENTS, STATUS_EVENTS)
    )


def ignored_trip_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """List the trips whose rider, status or fare was corrected after the staged version.

    ``gross_change`` is the change in gross revenue if the marts were to apply the correction.
    """
    return find_corrected_trips(Tables(spark, source)[TRIPS.name])
