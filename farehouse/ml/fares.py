"""Estimate the expected fare of completed trips."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import TRAINING_CUTOFF
from farehouse.functions.rides import is_completed
from farehouse.functions.times import seconds_between, timestamp
from farehouse.ml.features import (
    piecewise_linear_features,
    clip,
    with_features,
    with_prior,
)
from farehouse.ml.store import ModelStore
from farehouse.models.registry import Source, Tables
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Destination, open_warehouse

# The label is log(fare / quote). It is clipped to this bound, about half to double the quote, so
# that the model does not learn to expect overcharges.
MAX_LOG_RATIO = 0.7

# Piecewise linear knots, in log(minutes / quote) for pace and log(quote / typical quote) for size.
PACE_KNOTS = (-3, -2, -1.2, -0.4, 0, 0.4, 0.8, 1.2, 2)
SIZE_KNOTS = (-1.5, -0.5, 0, 0.5, 2)
TYPICAL_QUOTE = 15


def filter_priced_trips(trips: DataFrame) -> DataFrame:
    """Return completed trips with a positive quote, fare and duration."""
    is_priced = (F.col("actual_fare") > 0) & (F.col("estimated_fare") > 0)
    has_duration = F.col("dropoff_at") > F.col("pickup_at")
    return trips.filter(is_completed() & is_priced & has_duration).select(
        "trip_id",
        "requested_at",
        "actual_fare",
        F.col("estimated_fare").cast("double").alias("quote"),
        F.col("surge_multiplier").cast("double").alias("surge"),
        (F.greatest(seconds_between("pickup_at", "dropoff_at"), F.lit(1)) / 60).alias(
            "minutes"
        ),
    )


def with_fare_features(trips: DataFrame) -> DataFrame:
    """Add features for duration relative to the pre-surge quote, that quote's size, and surge."""
    base_quote = F.col("quote") / F.greatest("surge", F.lit(1))
    features = {
        **piecewise_linear_features(
            "pace", F.log(F.col("minutes") / base_quote), PACE_KNOTS
        ),
        **piecewise_linear_features(
            "size", F.log(base_quote / TYPICAL_QUOTE), SIZE_KNOTS
        ),
        "surge": F.log("surge"),
    }
    return with_features(trips, features, width=512)


def train(trips: DataFrame) -> LinearRegressionModel:
    """Fit the log fare-to-quote ratio by least squares, in a single pass over the trips."""
    log_ratio = F.log(F.col("actual_fare") / F.col("quote"))
    labelled = trips.withColumn("label", clip(log_ratio, -MAX_LOG_RATIO, MAX_LOG_RATIO))
    examples = with_fare_features(with_prior(labelled, -0.1, 0.1))
    return LinearRegression(solver="normal", regParam=1e-4).fit(examples)


def expected_fare_model(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cut: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Estimate each completed trip's fare from its quote and duration, to detect overcharges.

    The model is trained on trips requested before ``cut``; later trips are scored and returned
    with their actual fare.
    """
    store = ModelStore(open_warehouse(spark, warehouse), "expected_fare")
    trips = materialize(filter_priced_trips(Tables(spark, source)["stg_trips"]))
    is_train = F.col("requested_at") < timestamp(cut)
    if retrain:
        store.save(train(trips.filter(is_train)))
    scored = store.load(LinearRegressionModel).transform(
        with_fare_features(trips.filter(~is_train))
    )
    expected_fare = F.col("quote") * F.exp("prediction")
    return scored.select("trip_id", "actual_fare", expected_fare.alias("expected_fare"))
