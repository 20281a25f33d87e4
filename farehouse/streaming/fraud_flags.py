"""Streaming fraud flags for trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.fraud.charges import filter_flagged_trips
from farehouse.incremental.trips import recompute_affected_facts
from farehouse.operators.joins import union_all
from farehouse.sources.raw import PAYMENTS, TRIPS
from farehouse.sources.warehouse import Destination, open_warehouse
from farehouse.streaming.feed import CATCH_UP, FeedConfig


def stream_trip_fraud_flags(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the table of flagged trips, retracting flags that later rows invalidate.

    A stream-stream join could neither hold state for weeks nor retract a result. Instead, each
    batch recomputes the affected trips from the trips and payments stored so far, and inserts,
    updates or deletes them in ``live.flagged_trips``.
    """
    target = open_warehouse(spark, warehouse).table("live", "flagged_trips")

    def update_flags(batch_df: DataFrame, notes: Mapping) -> None:
        trips = batch_df.filter(F.isnotnull("trip")).select("trip.*")
        payments = batch_df.filter(F.isnotnull("payment")).select("payment.*")
        affected_ids, facts = recompute_affected_facts(target, trips, payments)
        target.merge(
            filter_flagged_trips(facts), ["trip_id"], notes, scope=affected_ids
        )

    combined_stream = union_all(
        [
            feed.read(spark, source, TRIPS).select(F.struct("*").alias("trip")),
            feed.read(spark, source, PAYMENTS).select(F.struct("*").alias("payment")),
        ]
    )
    feed.run(combined_stream, target, update_flags)
    return target.read()
