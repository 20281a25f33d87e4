"""Jobs that rebuild one table, overwrite its stored version and return the stored data.

Use these to test or repair a single table; ``farehouse.plans`` builds whole layers. A valid
ID is one that is neither null nor negative.
"""

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.registry import Source, Tables, store
from farehouse.models.staging import build_snapshot_source
from farehouse.sources.warehouse import Destination, open_warehouse


def publish(
    spark: SparkSession, source: Source, warehouse: Destination, *model_names: str
) -> DataFrame:
    """Build and store models in order: the first from ``source``, the rest from the warehouse."""
    warehouse = open_warehouse(spark, warehouse)
    with warehouse.exclusive_run(model_names[-1]) as run_no:
        for name in model_names:
            table = store(warehouse, name, Tables(spark, source).derive(name), run_no)
            source = warehouse
    return table.read()


def stg_cities(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Stage cities, deduplicating to the row with the earliest launch date per valid ID."""
    return publish(spark, source, warehouse, "stg_cities")


def stg_drivers(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Stage the drivers: for each valid id, the row created first.

    That is usually the driver as onboarded. Later versions are in the driver history.
    """
    return publish(spark, source, warehouse, "stg_drivers")


def stg_riders(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Stage the riders: for each valid id, the row created first."""
    return publish(spark, source, warehouse, "stg_riders")


def stg_trips(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Stage the trips: for each valid id, the row created first.

    Odd statuses, impossible times and unknown references stay, for the data tests to report.
    """
    return publish(spark, source, warehouse, "stg_trips")


def stg_payments(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Stage the payment attempts: for each valid id, the row created first.

    A trip keeps all its attempts, so retries and double charges remain visible.
    """
    return publish(spark, source, warehouse, "stg_payments")


def stg_driver_status_events(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Fully refresh staged status events, deduplicating to the earliest event per valid ID.

    Unlike the incremental merge, this includes late-arriving events.
    """
    return publish(spark, source, warehouse, "stg_driver_status_events")


def drivers_snapshot_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return all source rows for the driver history, with timestamps as second-precision strings.

    Nothing is deduplicated or stored.
    """
    return build_snapshot_source(Tables(spark, source)["drivers_raw"])


def int_trips(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Store each staged trip with its duration and its corporate and extreme surge flags."""
    return publish(spark, source, warehouse, "int_trips")


def int_payments(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Store each trip's net revenue, payment counts and duplicate payment flag.

    Net revenue is the sum of successful payment amounts minus provider fees.
    """
    return publish(spark, source, warehouse, "int_payments")


def int_trips_enriched(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Store each trip with its payment totals and all three fraud flags."""
    return publish(spark, source, warehouse, "int_trips_enriched")


def int_driver_metrics(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Store each driver's lifetime trips and revenue without publishing the dimension."""
    return publish(spark, source, warehouse, "int_driver_metrics")


def int_rider_metrics(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Store each rider's lifetime value, trips and cities without publishing the dimension."""
    return publish(spark, source, warehouse, "int_rider_metrics")


def facts_trips(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Publish the fact table: one row per trip, with revenue measures and fraud flags.

    Includes trips of every status, as well as trips with an unknown driver, rider or city.
    """
    return publish(spark, source, warehouse, "facts_trips")


def dim_drivers(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Publish the driver dimension, with lifetime trips, mean fare, gross and net revenue.

    Metrics cover completed trips only. The upstream ``int_driver_metrics`` table is also stored.
    """
    return publish(spark, source, warehouse, "int_driver_metrics", "dim_drivers")


def dim_riders(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Publish the rider dimension, with lifetime value, trips, cities visited and last ride.

    Metrics cover completed trips only. The upstream ``int_rider_metrics`` table is also stored.
    """
    return publish(spark, source, warehouse, "int_rider_metrics", "dim_riders")


def dim_cities(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Stage cities and publish the city dimension, including cities that have not launched."""
    return publish(spark, source, warehouse, "stg_cities", "dim_cities")


def dim_vehicles(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Publish the vehicle dimension, derived from the vehicle IDs in drivers and trips.

    A ``drivers_seen`` count above ``assigned_drivers`` indicates a shared vehicle.
    """
    return publish(spark, source, warehouse, "dim_vehicles")
