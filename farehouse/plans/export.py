"""Denormalize the star schema into one wide table for reporting tools that cannot join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.times import truncate_to_month
from farehouse.models.registry import Source, Tables
from farehouse.operators.skew import HotKeys, salted_lookup
from farehouse.sources.raw import TRIPS
from farehouse.sources.warehouse import Destination, open_warehouse


def build_wide_trips(
    facts: DataFrame,
    cities: DataFrame,
    drivers: DataFrame,
    riders: DataFrame,
    hot: HotKeys,
) -> DataFrame:
    """Return one row per trip with its city, driver and rider attributes, null if unmatched."""
    driver_rating = F.col("rating").alias("driver_rating")
    rider_country = F.col("country").alias("rider_country")
    dimensions = {
        "city_id": cities.select("city_id", "city_name"),
        "driver_id": drivers.select(
            "driver_id", driver_rating, "driver_lifetime_trips"
        ),
        "rider_id": riders.select("rider_id", rider_country, "rider_lifetime_value"),
    }
    trip_month = truncate_to_month("requested_at").alias("trip_month")
    wide_df = facts.select(
        "trip_id", trip_month, "status", "actual_fare", "net_revenue", *dimensions
    )
    for join_key, dimension in dimensions.items():
        wide_df = salted_lookup(
            wide_df, dimension, join_key, hot, row_id="trip_id"
        ).drop(join_key)
    return wide_df


def trips_wide_export(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Export all trips with their city, driver and rider as one wide table, partitioned by month.

    A rerun fully overwrites ``exports.trips_wide``. Trips with a null request time are written
    to their own partition.
    """
    tables = Tables(spark, source)
    tables.compute_facts_once()
    wide_df = build_wide_trips(
        tables["facts_trips"],
        tables["dim_cities"],
        tables["dim_drivers"],
        tables["dim_riders"],
        tables.hot_keys(TRIPS, "city_id", "driver_id", "rider_id"),
    )
    export_table = open_warehouse(spark, warehouse).table("exports", "trips_wide")
    # Unlike repartition, the rebalance hint splits a large month across multiple write tasks.
    export_table.replace(
        wide_df.hint("rebalance", "trip_month"), partition_by="trip_month"
    )
    return export_table.read().select(*wide_df.columns)
