"""Point-in-time queries over the driver history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.business_dates import FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY
from farehouse.functions.columns import explode_structs, make_struct
from farehouse.functions.times import DAY, TimeGrid, to_date, timestamp
from farehouse.history.drivers import build_driver_versions
from farehouse.models.registry import Source, Tables
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.timeline import LastBefore, as_of_join, add_window_measures


def get_attribute_changes(versions: DataFrame) -> DataFrame:
    """Return one row per version and attribute that differs from the driver's previous version."""
    tracked_attributes = {
        "driver_status": F.col("driver_status"),
        "vehicle_id": F.col("vehicle_id"),
        "rating": F.round("rating", 2).cast("string"),
    }
    states = versions.select(
        "driver_id", "valid_from", make_struct(**tracked_attributes).alias("new")
    )
    comparisons = [
        make_struct(
            attribute=F.lit(name), old_value=f"old.{name}", new_value=f"new.{name}"
        )
        for name in tracked_attributes
    ]
    return (
        add_window_measures(states, "driver_id", ["valid_from"], old=LastBefore("new"))
        .filter(F.isnotnull("old"))
        .select(
            "driver_id",
            F.col("valid_from").alias("changed_at"),
            explode_structs(*comparisons),
        )
        .filter(~F.equal_null("old_value", "new_value"))
    )


def with_driver_at_request(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each trip to the driver version valid at request time, if there is one."""
    assigned_vehicle = F.col("vehicle_id").alias("assigned_vehicle_id")
    joined = as_of_join(
        trips.select("trip_id", "driver_id", "requested_at", "vehicle_id"),
        versions.select(
            "driver_id", "valid_from", "driver_status", "rating", assigned_vehicle
        ),
        "driver_id",
        row_order=("requested_at", "trip_id"),
        state_order=("valid_from", F.lit(0)),
    )
    mismatch = F.col("vehicle_id") != F.col("assigned_vehicle_id")
    return joined.withColumn("vehicle_mismatch", mismatch).drop("vehicle_id")


def build_daily_roster(versions: DataFrame, days: TimeGrid) -> DataFrame:
    """Compute the driver count and average rating per day, city and status, as of midnight.

    To avoid a row per driver and day, each change is treated as a delta that moves one driver
    between groups, and only the groups' running totals are forward-filled across days. Each
    window partition holds at most one row per day.
    """
    sign, rating = F.col("sign"), F.col("rating")
    group_window = Window.partitionBy("city_id", "driver_status").orderBy("day_no")
    running_totals = (
        _compute_roster_deltas(versions, days)
        .groupBy("city_id", "driver_status", "day_no")
        .agg(
            F.sum(sign).alias("drivers"),
            F.sum(F.when(rating.isNotNull(), sign)).alias("rated"),
            F.sum(F.when(sign > 0, rating).otherwise(-rating)).alias("ratings"),
        )
        .withColumns(
            {
                name: F.sum(name).over(group_window)
                for name in ("drivers", "rated", "ratings")
            }
        )
        .withColumn(
            "last_day_no", F.lead("day_no", default=days.count).over(group_window) - 1
        )
    )
    return (
        running_totals.filter(F.col("drivers") > 0)
        .withColumn("day_no", F.explode(F.sequence("day_no", "last_day_no")))
        .select(
            to_date(days.time_of("day_no")).alias("roster_date"),
            "city_id",
            "driver_status",
            "drivers",
            F.try_divide(F.col("ratings").cast("double"), "rated").alias("avg_rating"),
        )
    )


def driver_attribute_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Log every change of a driver's status, vehicle or rating, with its old and new value.

    Values are returned as strings, with ratings rounded to two decimals. A transition to null
    counts as a change, but a driver's first version does not.
    """
    return get_attribute_changes(
        build_driver_versions(Tables(spark, source)["drivers_raw"])
    )


def trips_driver_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each trip with its driver's status, rating and vehicle as of the request time.

    This exposes trips driven while suspended or in a vehicle other than the assigned one. Trips
    that predate their driver's first version are kept, with null driver attributes.
    """
    tables = Tables(spark, source)
    return with_driver_at_request(
        tables["stg_trips"], build_driver_versions(tables["drivers_raw"])
    )


def driver_roster_daily(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_BUSINESS_DAY,
    last_day: date = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Report the driver count and average rating per city and status at the start of each day."""
    versions = build_driver_versions(Tables(spark, source)["drivers_raw"])
    return build_daily_roster(versions, TimeGrid(first_day, last_day, DAY))


def _compute_roster_deltas(versions: DataFrame, days: TimeGrid) -> DataFrame:
    """Return start-of-day deltas: ``sign`` 1 for the group a driver joined, -1 for the one left."""
    dated_versions = versions.filter(
        F.col("valid_from") <= timestamp(days.last)
    ).select(
        "driver_id",
        "valid_from",
        days.first_to_see("valid_from").alias("day_no"),
        F.struct("city_id", "driver_status", "rating").alias("joined"),
    )
    deltas = [
        make_struct(sign=F.lit(1), state="joined"),
        make_struct(sign=F.lit(-1), state="left"),
    ]
    return (
        get_first_per_key(
            dated_versions, ["driver_id", "day_no"], [F.desc("valid_from")]
        )
        .withColumn(
            "left",
            F.lag("joined").over(Window.partitionBy("driver_id").orderBy("day_no")),
        )
        .select("day_no", explode_structs(*deltas))
        .filter(F.isnotnull("state"))
        .select("day_no", "sign", "state.*")
    )
