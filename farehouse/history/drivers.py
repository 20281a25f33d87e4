"""SCD Type 2 driver history. Changes are tracked at one-second granularity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import RUN_CUTOFFS
from farehouse.functions.times import SECOND, floor_to_period
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import cast_to_staged_types, filter_valid_keys
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.versions import add_scd2_columns, compute_snapshot_changes
from farehouse.sources.raw import DRIVERS, is_visible_at
from farehouse.sources.warehouse import Destination, open_warehouse

TRACKED_ATTRIBUTES = (
    "city_id",
    "onboarding_date",
    "driver_status",
    "vehicle_id",
    "rating",
)
VERSION_KEY = ("driver_id", "valid_from")


def get_effective_dated_rows(raw_drivers: DataFrame) -> DataFrame:
    """Return valid, timestamped driver rows as staged types, with ``valid_from`` and ``load_seq``."""
    valid_drivers = filter_valid_keys(raw_drivers, DRIVERS).filter(
        F.isnotnull("updated_at")
    )
    return cast_to_staged_types(
        valid_drivers,
        DRIVERS,
        floor_to_period("updated_at", SECOND).alias("valid_from"),
        "load_seq",
    )


def deduplicate_versions(effective_dated_rows: DataFrame) -> DataFrame:
    """Deduplicate to one version per driver and second, keeping the row that was loaded first."""
    versions = effective_dated_rows.select(
        "driver_id", *TRACKED_ATTRIBUTES, "valid_from", "load_seq"
    )
    return get_first_per_key(versions, VERSION_KEY, ["load_seq"])


def build_driver_versions(raw_drivers: DataFrame) -> DataFrame:
    """Return every version of each driver with its effective timestamp."""
    return deduplicate_versions(get_effective_dated_rows(raw_drivers)).drop("load_seq")


def get_latest_versions(raw_drivers: DataFrame) -> DataFrame:
    """Return each driver's latest version for a snapshot, with a deterministic ``version_id``."""
    newest_first = [F.desc("valid_from"), "load_seq"]
    return get_first_per_key(
        get_effective_dated_rows(raw_drivers), ["driver_id"], newest_first
    ).select(
        "driver_id",
        *TRACKED_ATTRIBUTES,
        floor_to_period("created_at", SECOND).alias("created_at"),
        F.col("valid_from").alias("updated_at"),
        F.concat_ws("@", "driver_id", "valid_from").alias("version_id"),
        "valid_from",
    )


def drivers_snapshot(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cuts: Sequence[datetime | None] = RUN_CUTOFFS,
) -> DataFrame:
    """Snapshot the drivers at each cutoff and merge the changes into the SCD Type 2 history.

    A driver whose latest row was updated after the current version began gets a new version, even
    if no attribute changed. Intermediate versions between two snapshots are missed; the history
    rebuild captures them all. The result is written to ``snapshots.drivers_snapshot``.
    """
    history_table = open_warehouse(spark, warehouse).table(
        "snapshots", "drivers_snapshot"
    )
    raw_drivers = Tables(spark, source)["drivers_raw"]
    for cutoff in cuts:
        existing = history_table.read() if history_table.exists else None
        latest = get_latest_versions(raw_drivers.filter(is_visible_at(cutoff)))
        history_table.merge(
            compute_snapshot_changes(existing, latest, "driver_id"), VERSION_KEY
        )
    return history_table.read()


def drivers_history_rebuild(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Rebuild the full driver history from all raw versions and overwrite the existing table.

    Each driver's versions are numbered and have no gaps or overlaps, even with late-arriving
    data. The result is written to ``snapshots.drivers_history``.
    """
    history_table = open_warehouse(spark, warehouse).table(
        "snapshots", "drivers_history"
    )
    history_table.replace(
        add_scd2_columns(
            build_driver_versions(Tables(spark, source)["drivers_raw"]), "driver_id"
        )
    )
    return history_table.read()


def snapshot_missed_versions(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cuts: Sequence[datetime | None] = RUN_CUTOFFS,
) -> DataFrame:
    """List the driver versions that no snapshot captured, to help tune the snapshot frequency.

    They were superseded before the next snapshot, or arrived after a newer version. The snapshot
    table is updated first; if ``cuts`` is empty, it is compared as is.
    """
    captured_versions = drivers_snapshot(spark, source, warehouse, cuts)
    all_versions = add_scd2_columns(
        build_driver_versions(Tables(spark, source)["drivers_raw"]), "driver_id"
    )
    missed_versions = all_versions.join(captured_versions, list(VERSION_KEY), "anti")
    return missed_versions.select(all_versions.columns).drop("is_current")
