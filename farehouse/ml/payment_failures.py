"""Payment failure prediction model."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import TRAINING_CUTOFF
from farehouse.functions.rides import is_failed_payment, is_successful_payment
from farehouse.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_to_period,
    interval,
    timestamp,
)
from farehouse.ml.risk import RiskModel
from farehouse.ml.store import ModelStore
from farehouse.models.registry import Source, Tables
from farehouse.operators.joins import union_all
from farehouse.operators.skew import hot_keys, salted_lookup
from farehouse.operators.timeline import SumBefore, add_window_measures
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Destination, open_warehouse

PROVIDER_PERIOD_KEY = ("payment_provider", "quarter")


def attempt_features() -> dict[str, Column]:
    """Return feature expressions that use only data available at the time of the attempt."""
    return {
        "amount": F.log(F.col("amount").cast("double") / 20),
        "earlier_failures": F.log1p("earlier_failures"),
        "provider_trouble": F.col("provider_trouble"),
        "provider": F.col("payment_provider"),
        "currency": F.col("currency"),
        "method": F.col("payment_method"),
        "corporate": F.col("is_corporate"),
        "retry": F.col("earlier_failures") > 0,
    }


PAYMENT_FAILURE_MODEL = RiskModel(
    "failed", attempt_features, ("rider_id",), row_id="payment_id"
)


def build_attempt_features(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Return settled attempts with label, trip attributes and strictly prior failure features."""
    attempts = materialize(
        payments.filter(
            F.isnotnull("created_at") & (is_successful_payment() | is_failed_payment())
        )
        .withColumns(
            {
                "failed": is_failed_payment(),
                "quarter": floor_to_period("created_at", QUARTER_HOUR),
            }
        )
        .withColumn("period", F.xxhash64(*PROVIDER_PERIOD_KEY))
        .drop("fee", "payment_status")
    )
    skewed_keys = hot_keys(attempts, "trip_id", "period")
    failure_rates = _compute_provider_failure_rates(attempts).withColumn(
        "period", F.xxhash64(*PROVIDER_PERIOD_KEY)
    )
    with_failures = _add_prior_failure_count(attempts)
    enriched = salted_lookup(
        with_failures,
        failure_rates,
        "period",
        skewed_keys,
        "payment_id",
        also=PROVIDER_PERIOD_KEY,
    )
    trip_attributes = trips.select(
        "trip_id", "rider_id", "payment_method", "is_corporate"
    )
    enriched = enriched.drop("quarter", "period")
    return salted_lookup(
        enriched, trip_attributes, "trip_id", skewed_keys, row_id="payment_id"
    )


def payment_failure_model(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cut: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict payment failures from attempt, trip and payment history features.

    History features cover the trip's prior failures, the provider's recent failure rate and the
    rider's historical failure rate. The model is trained on attempts made before ``cut``. The
    remaining attempts are scored and returned with their actual outcome.
    """
    store = ModelStore(open_warehouse(spark, warehouse), "payment_failure")
    tables = Tables(spark, source)
    attempts = materialize(
        build_attempt_features(tables["stg_payments"], tables["stg_trips"])
    )
    is_before_cutoff = F.col("created_at") < timestamp(cut)
    if retrain:
        PAYMENT_FAILURE_MODEL.train(attempts.filter(is_before_cutoff), store)
    scored = PAYMENT_FAILURE_MODEL.score(attempts.filter(~is_before_cutoff), store)
    return scored.select(
        "payment_id", "failed", F.col("risk").alias("failure_probability")
    )


def _add_prior_failure_count(attempts: DataFrame) -> DataFrame:
    """Add the number of strictly earlier failed attempts for the same trip.

    Failure events sort after all attempts with the same timestamp, so ties are not counted.
    """
    failures = attempts.filter(F.col("failed") & F.isnotnull("trip_id"))
    timeline = union_all(
        [
            attempts.withColumn("failures", F.lit(0)),
            failures.select(
                "trip_id", "created_at", "payment_id", F.lit(1).alias("failures")
            ),
        ]
    )
    order_by = ["created_at", "failures", "payment_id"]
    with_counts = add_window_measures(
        timeline, "trip_id", order_by, earlier_failures=SumBefore("failures")
    )
    return with_counts.filter(F.col("failures") == 0).drop("failures")


def _compute_provider_failure_rates(attempts: DataFrame) -> DataFrame:
    """Compute the preceding hour's smoothed failure rate per provider and 15-minute period."""
    offsets = range(1, HOUR // QUARTER_HOUR + 1)
    next_periods = F.array(
        *(F.col("quarter") + interval(offset * QUARTER_HOUR) for offset in offsets)
    )
    return (
        attempts.groupBy("payment_provider", "quarter")
        .agg(F.count("*").alias("made"), F.count_if("failed").alias("failures"))
        .withColumn("quarter", F.explode(next_periods))
        .groupBy("payment_provider", "quarter")
        .agg((F.sum("failures") / (F.sum("made") + 5)).alias("provider_trouble"))
    )
