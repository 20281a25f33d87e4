"""Star schema definitions for reporting, with owners, tags and column descriptions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.money import sum_amounts
from farehouse.functions.rides import is_completed
from farehouse.models.intermediate import (
    driver_metrics,
    enrich_trips,
    payment_totals,
    rider_metrics,
    trip_measures,
)
from farehouse.operators.joins import union_all


@dataclass(frozen=True)
class Mart:
    """Definition of a published table, including its owner, tags and column descriptions."""

    owner: str
    tags: tuple[str, ...]
    columns: Mapping[str, str]
    # Sort columns for the data files, chosen to match the most common query filters.
    order: tuple[str, ...] = ()

    @property
    def notes(self) -> dict:
        """Metadata stored with the table."""
        return {"owner": self.owner, "tags": list(self.tags)}

    def select(self, df: DataFrame) -> DataFrame:
        """Select the mart's columns from ``df`` in their declared order."""
        return df.select(*self.columns)


FACTS_TRIPS = Mart(
    "analytics_team",
    ("operations", "fraud", "finance"),
    {
        "trip_id": "The trip; one row each, whatever its status.",
        "city_id": "Where the trip was requested; joins to dim_cities.",
        "driver_id": "Who drove; joins to dim_drivers.",
        "rider_id": "Who booked; joins to dim_riders.",
        "vehicle_id": "The vehicle used; joins to dim_vehicles.",
        "pickup_at": "When the rider got in, in UTC.",
        "dropoff_at": "When the rider got out, in UTC.",
        "requested_at": "When the ride was ordered, in UTC.",
        "status": "How the trip ended: completed, cancelled or no_show.",
        "payment_method": "How the rider chose to pay: card, wallet or cash.",
        "corporate_trip_flag": "Y if an employer pays, else N.",
        "trip_duration_minutes": "Whole minutes from pickup to dropoff.",
        "failed_payment_on_completed_trip": "Y if completed and charged, but never successfully.",
        "duplicate_payment_flag": "Y if charged more than once, N if once, null if never.",
        "successful_payments": "Charges that went through; null if none was attempted.",
        "failed_payments": "Charges that were declined; null if none was attempted.",
        "extreme_surge_flag": "Y if the price was multiplied by more than ten, else N.",
        "actual_fare": "The final price.",
        "net_revenue": "Successful charges less provider fees; null if none was attempted.",
    },
    order=("requested_at", "trip_id"),
)
DIM_DRIVERS = Mart(
    "driver_ops_team",
    ("operations", "finance"),
    {
        "driver_id": "The driver; one row each.",
        "city_id": "Home city, as first recorded.",
        "driver_status": "Active, suspended or inactive, as first recorded.",
        "rating": "Average rating by riders, as first recorded.",
        "vehicle_id": "Assigned vehicle, as first recorded.",
        "onboarding_date": "The day the driver joined.",
        "created_at": "When the record was made, in UTC.",
        "updated_at": "When the staged version of the record was written, in UTC.",
        "driver_lifetime_trips": "Completed trips to date.",
        "avg_trip_value": "Mean fare of the completed trips, 0 if none.",
        "gross_revenue": "Fares of the completed trips.",
        "net_revenue": "Successful charges for the completed trips, less provider fees.",
        "first_trip_at": "When the earliest completed trip was requested.",
        "last_trip_at": "When the latest completed trip was requested.",
    },
)
DIM_RIDERS = Mart(
    "marketing_team",
    ("operations", "finance"),
    {
        "rider_id": "The rider; one row each.",
        "signup_date": "The day the account was opened.",
        "country": "Country given at signup.",
        "referral_code": "Code typed at signup, if any.",
        "created_at": "When the record was made, in UTC.",
        "rider_lifetime_value": "Fares of the completed trips, 0 if none.",
        "rider_total_trips": "Completed trips to date.",
        "count_cities_visited": "Different cities of the completed trips; null without any trip.",
        "last_ride_date": "When the latest completed trip was requested.",
    },
)
DIM_CITIES = Mart(
    "analytics_team",
    ("operations",),
    {
        "city_id": "The city; one row each.",
        "city_name": "Its name.",
        "country": "The country it lies in.",
        "launch_date": "The first day of service, which may lie ahead.",
    },
)
DIM_VEHICLES = Mart(
    "driver_ops_team",
    ("operations",),
    {
        "vehicle_id": "The vehicle; one row for each that a driver or a trip names.",
        "assigned_drivers": "Drivers it is assigned to.",
        "completed_trips": "Completed trips made in it.",
        "drivers_seen": "Different drivers of those trips.",
        "gross_revenue": "Fares of those trips.",
        "first_trip_at": "When the earliest of those trips was requested.",
        "last_trip_at": "When the latest of those trips was requested.",
    },
)


def build_trip_facts(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Build fact rows for staged trips. ``payments`` must include all of their staged payments."""
    return FACTS_TRIPS.select(
        enrich_trips(trip_measures(trips), payment_totals(payments))
    )


def build_lifetime_dimensions(
    facts: DataFrame, drivers: DataFrame, riders: DataFrame
) -> dict[str, DataFrame]:
    """Build the driver and rider dimensions, keyed by table name, using trips from ``facts``."""
    return {
        "dim_drivers": DIM_DRIVERS.select(driver_metrics(drivers, facts)),
        "dim_riders": DIM_RIDERS.select(rider_metrics(riders, facts)),
    }


def vehicles(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Build the vehicle dimension from the IDs in drivers and trips, as it has no source table."""
    completed_trip = F.when(
        is_completed(), F.struct("driver_id", "actual_fare", "requested_at")
    )
    vehicle_refs = union_all(
        [
            drivers.select("vehicle_id", F.col("driver_id").alias("assigned_to")),
            trips.select("vehicle_id", completed_trip.alias("ride")),
        ]
    )
    vehicle_metrics = (
        vehicle_refs.filter(F.col("vehicle_id") != "")
        .groupBy("vehicle_id")
        .agg(
            F.count("assigned_to").alias("assigned_drivers"),
            F.count("ride").alias("completed_trips"),
            F.count_distinct("ride.driver_id").alias("drivers_seen"),
            sum_amounts("ride.actual_fare").alias("gross_revenue"),
            F.min("ride.requested_at").alias("first_trip_at"),
            F.max("ride.requested_at").alias("last_trip_at"),
        )
    )
    return DIM_VEHICLES.select(vehicle_metrics)
