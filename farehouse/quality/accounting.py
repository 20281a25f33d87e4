"""Reconcile row counts and monetary totals between layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.money import subtract_totals, zero_if_null, sum_amounts
from farehouse.functions.rides import is_completed, net_amount, is_successful_payment
from farehouse.models.registry import Source, Tables
from farehouse.operators.joins import union_all
from farehouse.sources.raw import RAW_TABLES, RawTable


def reconcile_row_counts(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Return one row that splits a raw table's row count into staged rows and four drop reasons."""
    versions = raw_df.groupBy(*table.columns).agg(
        F.count("*").alias("copies"), F.min("load_seq").alias("load_seq")
    )
    counts_by_key = versions.groupBy(table.key).agg(
        F.sum("copies").alias("arrived"),
        F.min_by("copies", F.struct(*table.staging_order)).alias("like_kept"),
    )
    key = F.col(table.key)
    raw_count = F.col("arrived")
    staged_version_count = F.col("like_kept")
    category_counts = {
        "raw_rows": raw_count,
        "null_key_rows": F.when(key.isNull(), raw_count),
        "negative_key_rows": F.when(key < 0, raw_count),
        "staged_rows": F.when(key >= 0, 1),
        "repeated_rows": F.when(key >= 0, staged_version_count - 1),
        "conflicting_rows": F.when(key >= 0, raw_count - staged_version_count),
    }
    totals = [
        F.zeroifnull(F.sum(count)).alias(name)
        for name, count in category_counts.items()
    ]
    return counts_by_key.agg(F.lit(table.name).alias("table_name"), *totals)


def compute_staged_totals(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the expected total of each mart ``measure``, assuming no orphaned foreign keys.

    The totals are computed independently of the mart logic so that they can expose bugs in it.
    """
    net_by_trip = (
        payments.filter(is_successful_payment())
        .groupBy("trip_id")
        .agg(F.sum(net_amount()).alias("net"))
    )
    completed_trips = trips.filter(is_completed()).select(
        "trip_id", "actual_fare", F.lit(True).alias("is_ride")
    )
    return _aggregate_measures(
        completed_trips.join(net_by_trip, "trip_id", "full"),
        driver_trips=F.count("is_ride"),
        rider_trips=F.count("is_ride"),
        driver_gross=F.sum("actual_fare"),
        rider_value=F.sum("actual_fare"),
        driver_net=sum_amounts("net", where=F.col("is_ride")),
        fact_net=F.sum("net"),
    )


def compute_mart_totals(
    facts: DataFrame, drivers: DataFrame, riders: DataFrame
) -> DataFrame:
    """Compute the total of each ``measure`` from the fact table and the two dimensions."""
    driver_totals = _aggregate_measures(
        drivers,
        driver_trips=F.sum("driver_lifetime_trips"),
        driver_gross=F.sum("gross_revenue"),
        driver_net=F.sum("net_revenue"),
    )
    rider_totals = _aggregate_measures(
        riders,
        rider_trips=F.sum("rider_total_trips"),
        rider_value=F.sum("rider_lifetime_value"),
    )
    return union_all(
        [
            driver_totals,
            rider_totals,
            _aggregate_measures(facts, fact_net=F.sum("net_revenue")),
        ]
    )


def staging_row_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw rows that staging keeps and drops, by table and drop reason.

    A row is dropped for a null key, for a negative key, as an exact duplicate of the staged row,
    or as a conflicting version of it. Only conflicting versions represent lost information.
    """
    tables = Tables(spark, source)
    return union_all(
        reconcile_row_counts(tables[table.name], table) for table in RAW_TABLES
    )


def mart_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report trips and revenue missing from the marts due to unknown drivers, riders and trips.

    Compares six totals from the staged trips and payments with their counterparts in the marts.
    """
    tables = Tables(spark, source)
    tables.compute_once("stg_trips", "stg_payments")
    staged_totals = compute_staged_totals(tables["stg_trips"], tables["stg_payments"])
    mart_totals = compute_mart_totals(
        tables["facts_trips"], tables["dim_drivers"], tables["dim_riders"]
    )
    return (
        staged_totals.withColumnRenamed("total", "staged_total")
        .join(mart_totals.withColumnRenamed("total", "mart_total"), "measure")
        .withColumn("difference", subtract_totals("staged_total", "mart_total"))
    )


def _aggregate_measures(df: DataFrame, **measures: Column) -> DataFrame:
    totals = df.agg(
        *(zero_if_null(value).alias(name) for name, value in measures.items())
    )
    return totals.unpivot([], None, "measure", "total")
