"""Rider acquisition, retention and lifetime value reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import int_div
from farehouse.functions.money import SUMMAND_TYPE, sum_amounts
from farehouse.functions.rides import is_completed
from farehouse.functions.times import truncate_to_month
from farehouse.models.registry import Source, Tables
from farehouse.operators.timeline import SumBefore, PartitionSum, add_window_measures


def compute_cohort_retention(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate active riders and fares by signup month and calendar months since signup."""
    cohorts = riders.filter(F.isnotnull("signup_date")).select(
        "rider_id", truncate_to_month("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_riders")
    )
    rider_months = (
        trips.filter(is_completed())
        .groupBy("rider_id", truncate_to_month("requested_at").alias("trip_month"))
        .agg(F.sum("actual_fare").alias("fares"))
    )
    return (
        rider_months.join(cohorts, "rider_id")
        .filter(F.col("trip_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "trip_month")
        .agg(
            F.count("*").alias("active_riders"),
            sum_amounts("fares").alias("gross_revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            F.months_between("trip_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
            "cohort_riders",
            "active_riders",
            (F.col("active_riders") / F.col("cohort_riders")).alias("retention"),
            "gross_revenue",
        )
    )


def rank_by_lifetime_value(riders: DataFrame) -> DataFrame:
    """Rank riders by descending lifetime value, avoiding a single-partition sort."""
    lifetime_value = F.col("rider_lifetime_value")
    riders_ahead = F.col("riders_ahead")
    ranked = add_window_measures(
        riders.select(
            "rider_id", lifetime_value, (-lifetime_value).alias("highest_first")
        ),
        key=None,
        order=["highest_first", "rider_id"],
        riders_ahead=SumBefore(F.lit(1)),
        all_riders=PartitionSum(F.lit(1)),
        value_ahead=SumBefore(lifetime_value, SUMMAND_TYPE),
    )
    return ranked.select(
        "rider_id",
        lifetime_value,
        (riders_ahead + 1).alias("place"),
        (int_div(10 * riders_ahead, F.col("all_riders")) + 1)
        .cast("int")
        .alias("decile"),
        (F.col("value_ahead") + lifetime_value.cast(SUMMAND_TYPE)).alias(
            "running_value"
        ),
    )


def aggregate_by_referral_code(riders: DataFrame) -> DataFrame:
    """Aggregate the rider dimension by referral code, ignoring surrounding spaces and ASCII case."""
    normalized_code = F.translate(
        F.trim("referral_code"), ascii_lowercase, ascii_uppercase
    )
    signup_count = F.count("*")
    converted_count = F.count_if(F.col("rider_total_trips") > 0)
    return (
        riders.withColumn("code", F.nullif(normalized_code, F.lit("")))
        .groupBy("code")
        .agg(
            signup_count.alias("signups"),
            converted_count.alias("converted_riders"),
            (converted_count / signup_count).alias("conversion_rate"),
            F.sum("rider_total_trips").alias("completed_trips"),
            sum_amounts("rider_lifetime_value").alias("lifetime_value"),
        )
    )


def rider_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Track active riders and spending over time for each monthly signup cohort.

    Retention is the share of the cohort, including non-riders, that completed a trip in a month.
    """
    tables = Tables(spark, source)
    return compute_cohort_retention(tables["stg_riders"], tables["stg_trips"])


def rider_value_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all riders by lifetime value, with deciles and a running total of that value.

    The running total shows how concentrated revenue is among the top customers.
    """
    return rank_by_lifetime_value(Tables(spark, source)["dim_riders"])


def referral_code_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare referral codes by signups, conversion to a first trip, and lifetime value.

    Codes are entered manually, so ' go ' is normalized to 'GO'. Riders without a code are grouped
    under null, which is the baseline for evaluating campaigns.
    """
    return aggregate_by_referral_code(Tables(spark, source)["dim_riders"])
