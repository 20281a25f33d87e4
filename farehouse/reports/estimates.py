"""Approximate dashboard metrics, using sketches where exact results would shuffle every trip."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import all_of, make_struct
from farehouse.functions.money import AMOUNT_TYPE
from farehouse.functions.rides import is_completed, trip_duration_minutes
from farehouse.functions.sketches import distinct_sketch
from farehouse.functions.times import to_date, seconds_between
from farehouse.models.registry import Source, Tables

ACTIVITY_WINDOWS_DAYS = (1, 7, 28)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of a percentile is at most the value count divided by this accuracy.
PERCENTILE_ACCURACY = 2000


def estimate_active_riders(trips: DataFrame) -> DataFrame:
    """Estimate distinct riders per city over rolling windows by merging daily HLL sketches."""
    city_window = Window.partitionBy("city_id").orderBy(F.unix_date("trip_date"))

    def estimate_rolling_riders(days: int) -> Column:
        merged_sketch = F.hll_union_agg("riders").over(
            city_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"riders_{days}d")

    return (
        trips.filter(
            is_completed()
            & all_of(map(F.isnotnull, ["city_id", "rider_id", "requested_at"]))
        )
        .groupBy("city_id", to_date("requested_at").alias("trip_date"))
        .agg(F.count("*").alias("trips"), distinct_sketch("rider_id").alias("riders"))
        .select(
            "city_id",
            "trip_date",
            "trips",
            *map(estimate_rolling_riders, ACTIVITY_WINDOWS_DAYS),
        )
    )


def estimate_trip_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate wait time, duration and fare percentiles for completed trips in each city."""

    def summarize(measure: Column) -> Column:
        quantiles = F.percentile_approx(
            measure, list(QUANTILES.values()), PERCENTILE_ACCURACY
        )
        return make_struct(
            value_count=F.count(measure),
            quantiles=quantiles.cast(f"ARRAY<{AMOUNT_TYPE}>"),
        )

    quantile_cols = [
        F.col("summary.quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return (
        trips.filter(is_completed())
        .groupBy("city_id")
        .agg(
            summarize(seconds_between("requested_at", "pickup_at")).alias(
                "wait_seconds"
            ),
            summarize(trip_duration_minutes()).alias("trip_duration_minutes"),
            summarize(F.col("actual_fare")).alias("actual_fare"),
        )
        .unpivot("city_id", None, "measure", "summary")
        .select("city_id", "measure", "summary.value_count", *quantile_cols)
        .filter(F.col("value_count") > 0)
    )


def approx_active_riders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each city's daily, weekly and four-week active riders, to within 5%.

    An active rider has at least one completed trip. Days without completed trips are omitted.
    """
    return estimate_active_riders(Tables(spark, source)["stg_trips"])


def approx_trip_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each city's median and tail wait times, durations and fares.

    The p50, p90 and p99 values come from actual trips, but their ranks are approximate.
    """
    return estimate_trip_percentiles(Tables(spark, source)["stg_trips"])
