"""Predict which ride requests will end in a cancellation or no-show."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import TRAINING_CUTOFF
from farehouse.functions.rides import is_completed, is_cancelled_or_no_show
from farehouse.functions.times import timestamp
from farehouse.ml.risk import RiskModel
from farehouse.ml.store import ModelStore
from farehouse.models.registry import Source, Tables
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Destination, open_warehouse

KNOWN_AT_REQUEST = (
    "rider_id",
    "driver_id",
    "city_id",
    "requested_at",
    "estimated_fare",
    "surge_multiplier",
    "payment_method",
    "is_corporate",
)


def request_features() -> dict[str, Column]:
    """Return the feature expressions derived from the ride request alone."""
    return {
        "surge": F.log("surge_multiplier"),
        "quote": F.log(F.col("estimated_fare").cast("double") / 20),
        "city": F.col("city_id").cast("string"),
        "method": F.col("payment_method"),
        "corporate": F.col("is_corporate"),
        "night": ~F.hour("requested_at").between(5, 21),
    }


CANCELLATION_MODEL = RiskModel(
    "lost", request_features, ("rider_id", "driver_id"), row_id="trip_id"
)


def trip_cancellation_model(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cut: date = TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict trip cancellations and no-shows using only data available at request time.

    The model uses request features along with rider and driver history. It is trained on trips
    requested before ``cut``; later trips are scored and returned with their actual outcome.
    """
    store = ModelStore(open_warehouse(spark, warehouse), "trip_cancellation")
    ended_trips = Tables(spark, source)["stg_trips"].filter(
        is_completed() | is_cancelled_or_no_show()
    )
    requests = materialize(
        ended_trips.select(
            "trip_id", *KNOWN_AT_REQUEST, is_cancelled_or_no_show().alias("lost")
        )
    )
    is_train = F.col("requested_at") < timestamp(cut)
    if retrain:
        CANCELLATION_MODEL.train(requests.filter(is_train), store)
    scored = CANCELLATION_MODEL.score(requests.filter(~is_train), store)
    return scored.select("trip_id", "lost", F.col("risk").alias("lost_probability"))
