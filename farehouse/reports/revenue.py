"""Revenue reports by driver, city and trip segment.

Gross revenue is the sum of fares for completed trips. Net revenue is the sum of their successful
payments minus provider fees. Both are attributed to the trip's request date, regardless of the
payment date.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.business_dates import SECOND_RUN_AT
from farehouse.functions.money import subtract_totals, sum_amounts
from farehouse.functions.rides import (
    is_completed,
    is_extreme_surge,
    is_cancelled_or_no_show,
)
from farehouse.functions.times import to_date, truncate_to_month, timestamp
from farehouse.models.marts import build_trip_facts
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import stage
from farehouse.operators.dedup import get_top_n_per_key
from farehouse.operators.joins import union_all
from farehouse.sources.raw import PAYMENTS, TRIPS, is_visible_at
from farehouse.sources.scratch import materialize


def get_top_drivers_by_revenue(
    facts: DataFrame, drivers: DataFrame, places: int
) -> DataFrame:
    """Return the top known drivers by net revenue on completed trips.

    Trips are pre-aggregated so that the join processes one row per driver.
    """
    driver_revenue = (
        facts.filter(is_completed())
        .groupBy("driver_id")
        .agg(F.sum("net_revenue").alias("total_driver_revenue"))
    )
    return (
        drivers.select("driver_id", "city_id", "rating")
        .join(driver_revenue, "driver_id")
        .orderBy(F.desc_nulls_last("total_driver_revenue"), "driver_id")
        .limit(places)
    )


def get_monthly_top_drivers(
    facts: DataFrame, drivers: DataFrame, places: int
) -> DataFrame:
    """Return the top known drivers by net revenue per city and month, with their revenue share."""
    group_cols = ["city_id", "trip_month"]
    driver_revenue = materialize(
        facts.filter(
            is_completed() & F.isnotnull("city_id") & F.isnotnull("requested_at")
        )
        .groupBy(
            "city_id",
            truncate_to_month("requested_at").alias("trip_month"),
            "driver_id",
        )
        .agg(
            F.count("*").alias("trips"), sum_amounts("net_revenue").alias("net_revenue")
        )
        .join(drivers, "driver_id", "semi")
    )
    city_month_totals = driver_revenue.groupBy(*group_cols).agg(
        F.sum("net_revenue").alias("of_all")
    )
    share = F.try_divide(F.col("net_revenue").cast("double"), "of_all")
    return (
        get_top_n_per_key(
            driver_revenue, group_cols, [F.desc("net_revenue"), "driver_id"], places
        )
        .join(city_month_totals, group_cols)
        .select(
            *group_cols,
            "place",
            "driver_id",
            "trips",
            "net_revenue",
            share.alias("revenue_share")
        )
    )


def compute_daily_revenue(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by city and request date, with rolling 7-day net revenue."""
    window_7d = (
        Window.partitionBy("city_id")
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-6, 0)
    )
    daily_totals = (
        facts.filter(F.isnotnull("requested_at"))
        .groupBy("city_id", to_date("requested_at").alias("trip_date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_completed()).alias("completed_trips"),
            sum_amounts("actual_fare", where=is_completed()).alias("gross_revenue"),
            sum_amounts("net_revenue", where=is_completed()).alias("net_revenue"),
        )
        .withColumn("net_revenue_7d", F.sum("net_revenue").over(window_7d))
    )
    key_cols = daily_totals.columns[:2]
    measure_cols = daily_totals.columns[2:]
    return daily_totals.join(cities, "city_id", "left").select(
        *key_cols, "city_name", *measure_cols
    )


def compute_corporate_split(facts: DataFrame) -> DataFrame:
    """Aggregate completed trips over a cube of month (M), city (C) and corporate flag (F).

    Trips are pre-aggregated per rider at the finest grain, so only those rows are expanded
    into the eight grouping sets.
    """
    dimension_codes = {"trip_month": "M", "city_id": "C", "corporate_trip_flag": "F"}
    grouping_codes = [
        F.when(F.grouping(name) == 0, code).otherwise("-")
        for name, code in dimension_codes.items()
    ]
    return (
        facts.filter(is_completed() & F.isnotnull("requested_at"))
        .withColumn("trip_month", truncate_to_month("requested_at"))
        .groupBy(*dimension_codes, "rider_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("actual_fare").alias("gross"),
            F.sum("net_revenue").alias("net"),
        )
        .cube(*dimension_codes)
        .agg(
            F.concat(*grouping_codes).alias("grouped_by"),
            F.sum("trips").alias("trips"),
            F.count_distinct("rider_id").alias("riders"),
            sum_amounts("gross").alias("gross_revenue"),
            sum_amounts("net").alias("net_revenue"),
        )
        .select(
            "grouped_by",
            *dimension_codes,
            "trips",
            "riders",
            "gross_revenue",
            "net_revenue"
        )
    )


def aggregate_by_surge_band(enriched_trips: DataFrame) -> DataFrame:
    """Aggregate trip outcomes, fares and net revenue by city and surge band."""
    surge = F.col("surge_multiplier")
    band = (
        F.when(surge.isNull(), "unknown")
        .when(surge <= 1, "none")
        .when(surge <= 2, "low")
        .when(is_extreme_surge(), "extreme")
        .otherwise("high")
    )
    return enriched_trips.groupBy("city_id", band.alias("surge_band")).agg(
        F.count("*").alias("trips"),
        F.count_if(is_completed()).alias("completed_trips"),
        F.count_if(is_cancelled_or_no_show()).alias("lost_trips"),
        (F.count_if(is_completed()) / F.count("*")).alias("completion_rate"),
        F.avg(F.when(is_completed(), F.col("actual_fare")))
        .cast("double")
        .alias("avg_fare"),
        sum_amounts("net_revenue", where=is_completed()).alias("net_revenue"),
    )


def find_restatements(facts_before: DataFrame, facts_after: DataFrame) -> DataFrame:
    """Find city-days whose completed trip count or net revenue differs between two fact tables."""
    combined_facts = union_all(
        [
            facts_before.withColumn("is_after", F.lit(False)),
            facts_after.withColumn("is_after", F.lit(True)),
        ]
    )
    is_after = F.col("is_after")
    return (
        combined_facts.filter(is_completed())
        .groupBy("city_id", to_date("requested_at").alias("trip_date"))
        .agg(
            F.count_if(~is_after).alias("trips_before"),
            F.count_if(is_after).alias("trips_after"),
            sum_amounts("net_revenue", where=~is_after).alias("net_before"),
            sum_amounts("net_revenue", where=is_after).alias("net_after"),
        )
        .withColumn("net_change", subtract_totals("net_after", "net_before"))
        .filter(
            (F.col("trips_before") != F.col("trips_after")) | (F.col("net_change") != 0)
        )
    )


def top_drivers_by_revenue(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """List the drivers with the highest net revenue on completed trips.

    Ties are broken by lowest driver ID. A driver whose trips were never charged has a null total
    and sorts last.
    """
    tables = Tables(spark, source)
    return get_top_drivers_by_revenue(
        tables["facts_trips"], tables["dim_drivers"], places
    )


def city_top_drivers_monthly(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Rank the highest-earning drivers in every city and month.

    Revenue is attributed to the trip's city, not the driver's home city.
    """
    tables = Tables(spark, source)
    return get_monthly_top_drivers(tables["facts_trips"], tables["dim_drivers"], places)


def city_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report trips, gross and net revenue per city and day, with rolling 7-day net revenue.

    The window covers the current day and the previous six calendar days, with or without trips.
    """
    tables = Tables(spark, source)
    return compute_daily_revenue(tables["facts_trips"], tables["dim_cities"])


def corporate_revenue_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Split revenue into corporate and personal by month and city, with all subtotals.

    ``grouped_by`` identifies the grouping set: 'MCF' is by month, city and flag, 'M--' is by month
    only and '---' is the grand total. Distinct rider counts are exact at every level.
    """
    return compute_corporate_split(Tables(spark, source)["facts_trips"])


def surge_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare completion rates, fares and net revenue across surge bands in each city.

    The bands are none (up to 1), low (up to 2), high (up to 10), extreme and unknown. They show
    where lost trips start to outweigh the gain from higher prices.
    """
    return aggregate_by_surge_band(Tables(spark, source)["int_trips_enriched"])


def revenue_restatement(
    spark: SparkSession, source: Source, reported_at: datetime = SECOND_RUN_AT
) -> DataFrame:
    """List the days closed as of ``reported_at`` that late-arriving data has since changed.

    Each row is a city-day that finance must restate, with old and new trip counts and net revenue.
    """
    tables = Tables(spark, source)

    def build_facts_as_of(cutoff: datetime | None) -> DataFrame:
        trips = stage(tables[TRIPS.name].filter(is_visible_at(cutoff)), TRIPS)
        payments = stage(tables[PAYMENTS.name].filter(is_visible_at(cutoff)), PAYMENTS)
        closed_day_trips = trips.filter(
            F.col("requested_at") < timestamp(reported_at.date())
        )
        return build_trip_facts(closed_day_trips, payments)

    return find_restatements(build_facts_as_of(reported_at), build_facts_as_of(None))
