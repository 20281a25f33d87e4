"""Per-city trip anomaly detection, independent of the rule-based fraud flags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import is_true, make_struct
from farehouse.functions.rides import is_completed, has_fraud_flag
from farehouse.functions.times import seconds_between
from farehouse.models.registry import Source, Tables
from farehouse.operators.skew import hot_keys, salted_lookup
from farehouse.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUARTILE_ACCURACY = 1000

# Lower bound on each signal's spread, so that a low-variance signal cannot dominate the score.
MIN_SPREADS = {
    "fare_vs_quote": 0.15,
    "duration_vs_quote": 0.3,
    "collected_vs_fare": 0.15,
    "surge": 0.45,
    "payment_attempts": 1.0,
}
PEER_GROUP_KEYS = ["city_id", "is_completed"]


def compute_trip_signals(enriched_trips: DataFrame) -> DataFrame:
    """Compute the signals used to compare each trip with its peer group.

    Ratios are expressed as differences of ``asinh``, which behaves like a logarithm for large
    values but is also defined for zero and negative ones.
    """
    duration_minutes = seconds_between("pickup_at", "dropoff_at") / 60
    quote = F.col("estimated_fare").cast("double")
    quote_before_surge = quote / F.greatest("surge_multiplier", F.lit(1))
    attempts = F.col("successful_payments") + F.col("failed_payments")
    return enriched_trips.select(
        "trip_id",
        "city_id",
        is_true(is_completed()).alias("is_completed"),
        has_fraud_flag().alias("has_fraud_flag"),
        (F.asinh("actual_fare") - F.asinh(quote)).alias("fare_vs_quote"),
        (F.asinh(duration_minutes) - F.asinh(quote_before_surge)).alias(
            "duration_vs_quote"
        ),
        (F.asinh(F.zeroifnull("net_revenue")) - F.asinh("actual_fare")).alias(
            "collected_vs_fare"
        ),
        F.asinh("surge_multiplier").alias("surge"),
        F.zeroifnull(attempts).alias("payment_attempts"),
    )


def score_trips(enriched_trips: DataFrame, threshold: float) -> DataFrame:
    """Score each trip by the largest robust z-score of its signals within its peer group.

    Peer groups are defined by city and by whether the trip was completed.
    """
    signals = materialize(compute_trip_signals(enriched_trips))
    quartile_aggs = [
        F.percentile_approx(signal, [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(
            f"usual_{signal}"
        )
        for signal in MIN_SPREADS
    ]
    z_scores = [
        make_struct(score=_robust_z_score(signal), signal=F.lit(signal))
        for signal in MIN_SPREADS
    ]
    score = F.col("furthest.score")
    # Materialize the quartiles so that Spark knows their size and can avoid shuffling the trips.
    peer_quartiles = materialize(signals.groupBy(*PEER_GROUP_KEYS).agg(*quartile_aggs))
    skewed_keys = hot_keys(signals, "city_id")
    return (
        salted_lookup(
            signals,
            peer_quartiles,
            "city_id",
            skewed_keys,
            row_id="trip_id",
            also=["is_completed"],
        )
        .withColumn("furthest", F.greatest(*z_scores))
        .select(
            "trip_id",
            "city_id",
            score.alias("anomaly_score"),
            F.when(score > 0, F.col("furthest.signal")).alias("strongest_signal"),
            (score >= threshold).alias("is_anomaly"),
            "has_fraud_flag",
        )
    )


def trip_anomaly_scores(
    spark: SparkSession, source: Source, threshold: float = 4.5
) -> DataFrame:
    """Score every trip by how unusual its fare, duration, surge or payments are for its city.

    The score is a robust z-score, and ``strongest_signal`` names the signal that produced it.
    Anomalies without a fraud flag are the cases that the three rule-based flags miss.
    """
    return score_trips(Tables(spark, source)["int_trips_enriched"], threshold)


def _robust_z_score(signal: str) -> Column:
    """Compute an absolute z-score from the median and IQR, which are robust to fraud outliers."""
    q1, median, q3 = (F.get(f"usual_{signal}", index) for index in range(3))
    spread = F.greatest((q3 - q1) / NORMAL_IQR, F.lit(MIN_SPREADS[signal]))
    return F.zeroifnull(F.abs(F.col(signal) - median) / spread)
