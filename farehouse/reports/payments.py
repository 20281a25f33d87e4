"""Payment provider reliability and fare reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.money import subtract_totals, zero_if_null, sum_amounts
from farehouse.functions.rides import is_failed_payment, is_successful_payment
from farehouse.functions.times import to_date
from farehouse.models.registry import Source, Tables
from farehouse.operators.skew import HotKeys, salted_lookup
from farehouse.sources.raw import PAYMENTS


def compute_daily_provider_stats(payments: DataFrame, hot: HotKeys) -> DataFrame:
    """Aggregate payment outcomes and fees by day, provider and currency.

    Whether a failure was recovered depends only on the trip's latest successful payment, so no
    pairwise join of attempts is needed.
    """
    dated_payments = payments.filter(F.isnotnull("created_at"))
    last_success = (
        dated_payments.filter(is_successful_payment() & F.isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(F.max("created_at").alias("last_success_at"))
    )
    success_count = F.count_if(is_successful_payment())
    failure_count = F.count_if(is_failed_payment())
    is_recovered = is_failed_payment() & (
        F.col("created_at") < F.col("last_success_at")
    )
    return (
        salted_lookup(dated_payments, last_success, "trip_id", hot, row_id="payment_id")
        .groupBy(
            to_date("created_at").alias("payment_date"), "payment_provider", "currency"
        )
        .agg(
            F.count("*").alias("attempts"),
            success_count.alias("successes"),
            failure_count.alias("failures"),
            F.try_divide(failure_count, success_count + failure_count).alias(
                "failure_rate"
            ),
            F.count_if(is_recovered).alias("recovered_failures"),
            sum_amounts("amount", where=is_successful_payment()).alias(
                "amount_collected"
            ),
            sum_amounts("fee", where=is_successful_payment()).alias("fees_paid"),
        )
    )


def find_fare_mismatches(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Find trips whose successful payments don't sum to the fare, and payments with no matching trip."""
    payment_totals = (
        payments.filter(is_successful_payment() & F.isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(F.sum("amount").alias("collected"))
    )
    fare = F.col("actual_fare")
    paid_amount = zero_if_null("collected")
    mismatch_type = (
        F.when(F.isnull("is_trip"), "no_trip")
        .when(fare.isNull(), "no_fare")
        .when((paid_amount == 0) & (fare > 0), "unpaid")
        .when(paid_amount < fare, "underpaid")
        .when(paid_amount > fare, "overpaid")
    )
    return (
        trips.select("trip_id", "actual_fare", F.lit(True).alias("is_trip"))
        .join(payment_totals, "trip_id", "full")
        .select(
            "trip_id",
            mismatch_type.alias("finding"),
            "actual_fare",
            paid_amount.alias("paid_amount"),
            subtract_totals(paid_amount, fare).alias("difference"),
        )
        .filter(F.isnotnull("finding"))
    )


def payment_provider_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Report each provider's daily failures, recovered failures and fees per currency.

    A failure counts as recovered if its trip was later paid through any provider.
    """
    tables = Tables(spark, source)
    return compute_daily_provider_stats(
        tables["stg_payments"], tables.hot_keys(PAYMENTS, "trip_id")
    )


def fare_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile trip fares with collected payments and list the mismatches on both sides.

    The finding is 'unpaid', 'underpaid', 'overpaid', 'no_fare' (the trip has a null fare) or
    'no_trip' (the payment references an unknown trip). Amounts are before fees.
    """
    tables = Tables(spark, source)
    return find_fare_mismatches(tables["stg_trips"], tables["stg_payments"])
