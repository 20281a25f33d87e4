"""Driver supply reports: online sessions, utilisation, supply versus demand, and churn."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import int_div, is_true, explode_structs, make_struct
from farehouse.functions.rides import (
    is_completed,
    is_offline_event,
    is_online_event,
    is_valid_status_event,
)
from farehouse.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_date,
    floor_to_period,
    interval,
    truncate_to_day,
    truncate_to_month,
    seconds_between,
)
from farehouse.models.registry import Source, Tables
from farehouse.operators.joins import lookup_join
from farehouse.operators.timeline import (
    FirstAfter,
    LastBefore,
    SumBefore,
    add_window_measures,
)
from farehouse.sources.scratch import materialize

# A longer session indicates a missing offline event rather than a real shift.
MAX_SHIFT_DURATION = DAY


def sessionize_events(events: DataFrame) -> DataFrame:
    """Build a session from each driver's transition to online until the next offline event, if any."""
    windowed_events = add_window_measures(
        events.filter(is_valid_status_event()),
        "driver_id",
        ["event_timestamp", "event_id"],
        was_online=LastBefore(is_online_event()),
        offline_at=FirstAfter(F.when(is_offline_event(), F.col("event_timestamp"))),
    )
    return windowed_events.filter(
        is_online_event() & ~is_true(F.col("was_online"))
    ).select(
        F.col("event_id").alias("start_event_id"),
        "driver_id",
        F.col("event_timestamp").alias("online_at"),
        "offline_at",
        seconds_between("event_timestamp", "offline_at").alias("online_seconds"),
    )


def compute_daily_utilisation(sessions: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute online seconds per driver and day, and the portion spent on completed trips."""
    start = F.col("since")
    end = F.col("until")
    work_date = F.col("work_date")
    spanned_dates = F.sequence(to_date(start), to_date(end - interval(SECOND)))
    overlap_seconds = seconds_between(
        F.greatest(start, truncate_to_day(work_date)),
        F.least(end, truncate_to_day(work_date + 1)),
    )
    return (
        _build_online_intervals(sessions, trips)
        .withColumn("work_date", F.explode(spanned_dates))
        .groupBy("driver_id", "work_date")
        .agg(
            F.sum(overlap_seconds).alias("online_seconds"),
            F.sum(F.when(F.col("open_rides") > 0, overlap_seconds).otherwise(0)).alias(
                "busy_seconds"
            ),
        )
        .withColumn("utilisation", F.col("busy_seconds") / F.col("online_seconds"))
    )


def compute_hourly_supply_demand(
    sessions: DataFrame, trips: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Count ride requests and online drivers per city and hour, using each driver's home city."""
    home_cities = drivers.select("driver_id", "city_id").filter(F.isnotnull("city_id"))
    max_hour_offset = int_div(
        seconds_between("first_hour", "offline_at"), HOUR // SECOND
    )
    supply = (
        lookup_join(_filter_valid_shifts(sessions), home_cities, ["driver_id"], "inner")
        .withColumn("first_hour", floor_to_period("online_at", HOUR))
        .withColumn("hour_no", F.explode(F.sequence(F.lit(0), max_hour_offset)))
        .withColumn(
            "hour_start", F.col("first_hour") + interval(HOUR) * F.col("hour_no")
        )
        .filter(F.col("hour_start") < F.col("offline_at"))
        .groupBy("city_id", "hour_start")
        .agg(F.count_distinct("driver_id").alias("online_drivers"))
    )
    demand = (
        trips.filter(F.isnotnull("city_id") & F.isnotnull("requested_at"))
        .groupBy("city_id", floor_to_period("requested_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("requests"))
    )
    return (
        demand.join(supply, ["city_id", "hour_start"], "full")
        .fillna(0, ["requests", "online_drivers"])
        .withColumn("requests_per_driver", F.try_divide("requests", "online_drivers"))
    )


def compute_monthly_churn(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned drivers per home city and month."""
    active_months = (
        trips.filter(is_completed() & F.isnotnull("requested_at"))
        .select("driver_id", truncate_to_month("requested_at").alias("month"))
        .distinct()
        .join(drivers.select("driver_id", "city_id"), "driver_id")
    )
    driver_window = Window.partitionBy("driver_id").orderBy("month")
    prev_active = F.lag("month").over(driver_window)
    next_active = F.lead("month").over(driver_window)
    activity_status = (
        F.when(prev_active.isNull(), "new")
        .when(prev_active == F.add_months("month", -1), "retained")
        .otherwise("returned")
    )
    churn_status = F.when(~next_active.eqNullSafe(F.add_months("month", 1)), "churned")
    transitions = explode_structs(
        make_struct(activity_month="month", move="arrival"),
        make_struct(activity_month=F.add_months("month", 1), move="departure"),
    )
    status_counts = [
        F.count_if(F.col("move") == status).alias(f"{status}_drivers")
        for status in ("new", "retained", "returned", "churned")
    ]
    monthly_counts = materialize(
        active_months.withColumns(
            {"arrival": activity_status, "departure": churn_status}
        )
        .select("city_id", transitions)
        .filter(F.isnotnull("move"))
        .groupBy("city_id", "activity_month")
        .agg(
            F.count_if(F.col("move") != "churned").alias("active_drivers"),
            *status_counts,
        )
    )
    # Drop the month after the data ends, when every driver would appear to have churned.
    return monthly_counts.filter(
        F.col("activity_month") < monthly_counts.agg(F.max("activity_month")).scalar()
    )


def driver_online_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize the drivers' online and offline events.

    Consecutive events with the same status are ignored after the first. An open session has a
    null ``offline_at``, and only a driver's latest session can be open.
    """
    return sessionize_events(Tables(spark, source)["stg_driver_status_events"])


def driver_daily_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of each driver's daily online time was spent carrying riders.

    Sessions are split at midnight, and those that are open or over 24 hours long are excluded.
    Time in overlapping trips counts once, so utilisation is between 0 and 1.
    """
    tables = Tables(spark, source)
    return compute_daily_utilisation(
        sessionize_events(tables["stg_driver_status_events"]), tables["stg_trips"]
    )


def city_hourly_supply_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare ride requests with online drivers for every city and hour.

    Drivers are counted in their home city for every hour that overlaps a shift of up to 24 hours.
    A high number of requests per driver shows where and when to recruit.
    """
    tables = Tables(spark, source)
    sessions = sessionize_events(tables["stg_driver_status_events"])
    return compute_hourly_supply_demand(
        sessions, tables["stg_trips"], tables["stg_drivers"]
    )


def driver_monthly_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Report new, retained, returned and churned drivers each month, by home city.

    A driver is active in any month with a completed trip, and churns in the next inactive month.
    """
    tables = Tables(spark, source)
    return compute_monthly_churn(tables["stg_drivers"], tables["stg_trips"])


def _filter_valid_shifts(sessions: DataFrame) -> DataFrame:
    """Keep closed sessions with a positive duration of at most ``MAX_SHIFT_DURATION``."""
    start = F.col("online_at")
    end = F.col("offline_at")
    return sessions.filter(
        (start < end) & (end - start <= interval(MAX_SHIFT_DURATION))
    )


def _build_online_intervals(sessions: DataFrame, trips: DataFrame) -> DataFrame:
    """Split shifts into intervals from ``since`` to ``until``, each with an ``open_rides`` count.

    Uses a sweep line instead of a range join. Start and end events are ordered per driver, and
    running counts give the number of open shifts and rides between consecutive events.
    """

    def truncate_to_seconds(df: DataFrame, *time_cols: str) -> DataFrame:
        return df.withColumns(
            {name: floor_to_period(name, SECOND) for name in time_cols}
        )

    def explode_boundaries(
        df: DataFrame, id_col: str, start_col: str, end_col: str, is_shift: bool
    ) -> DataFrame:
        return df.select(
            "driver_id",
            F.col(id_col).alias("span_id"),
            F.lit(is_shift).alias("is_shift"),
            explode_structs(
                make_struct(until=start_col, step=F.lit(1)),
                make_struct(until=end_col, step=F.lit(-1)),
            ),
        )

    shifts = _filter_valid_shifts(
        truncate_to_seconds(sessions, "online_at", "offline_at")
    )
    rides = truncate_to_seconds(trips, "pickup_at", "dropoff_at").filter(
        is_completed()
        & F.isnotnull("driver_id")
        & (F.col("pickup_at") < F.col("dropoff_at"))
    )
    shift_boundaries = explode_boundaries(
        shifts, "start_event_id", "online_at", "offline_at", is_shift=True
    )
    ride_boundaries = explode_boundaries(
        rides, "trip_id", "pickup_at", "dropoff_at", is_shift=False
    )
    intervals = add_window_measures(
        shift_boundaries.union(ride_boundaries),
        "driver_id",
        ["until", "is_shift", "span_id"],
        since=LastBefore("until"),
        open_shifts=SumBefore(F.when(F.col("is_shift"), F.col("step"))),
        open_rides=SumBefore(F.when(~F.col("is_shift"), F.col("step"))),
    )
    return intervals.filter(
        (F.col("open_shifts") > 0) & (F.col("since") < F.col("until"))
    )
