"""Reports on fraud-flagged trips and duplicate charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.rides import FRAUD_FLAGS, has_fraud_flag, is_successful_payment
from farehouse.functions.times import seconds_between
from farehouse.models.registry import Source, Tables
from farehouse.operators.skew import hot_keys, salted_lookup
from farehouse.sources.scratch import materialize


def filter_flagged_trips(trip_facts: DataFrame) -> DataFrame:
    """Return the trips with at least one fraud flag set."""
    flagged_trips = trip_facts.filter(has_fraud_flag())
    return flagged_trips.select(
        "trip_id", "city_id", "driver_id", "rider_id", *FRAUD_FLAGS
    )


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find successful payments that duplicate an earlier one on trip, amount and currency.

    The original is found with an aggregation and a salted join, because a window would put every
    row of a runaway retry loop into a single task.
    """
    charge_keys = ["trip_id", "amount", "currency"]
    charges = materialize(
        payments.filter(
            is_successful_payment() & F.isnotnull("trip_id") & F.isnotnull("amount")
        ).select(
            "payment_id",
            "created_at",
            *charge_keys,
            F.xxhash64(*charge_keys).alias("charge"),
        )
    )
    original_charges = (
        charges.groupBy("charge", *charge_keys)
        .agg(
            F.min(F.struct("created_at", "payment_id")).alias("original"),
            F.count("*").alias("times_charged"),
        )
        .filter(F.col("times_charged") > 1)
    )
    skewed_keys = hot_keys(charges, "charge")
    return (
        salted_lookup(
            charges,
            original_charges,
            "charge",
            skewed_keys,
            row_id="payment_id",
            also=charge_keys,
        )
        .filter(F.col("payment_id") != F.col("original.payment_id"))
        .select(
            "payment_id",
            *charge_keys,
            F.col("original.payment_id").alias("original_payment_id"),
            seconds_between("original.created_at", "created_at").alias("seconds_after"),
        )
    )


def fraud_detection_insights(spark: SparkSession, source: Source) -> DataFrame:
    """List the trips that have at least one of the three fraud flags.

    The flags are: more than one payment attempt, a completed trip whose payment attempts were all
    unsuccessful, and a surge multiplier above ten.
    """
    return filter_flagged_trips(Tables(spark, source)["facts_trips"])


def double_charges(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate charges as refund candidates.

    The duplicate payment flag also marks harmless retries after a failure. This report includes
    only successful payments that duplicate a successful one, with the original id and the delay.
    """
    return find_duplicate_charges(Tables(spark, source)["stg_payments"])
