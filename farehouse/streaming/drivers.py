"""Streaming driver tables. Results are independent of row arrival order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.rides import is_online_event, is_valid_status_event
from farehouse.history.drivers import (
    VERSION_KEY,
    get_effective_dated_rows,
    deduplicate_versions,
)
from farehouse.models.staging import cast_to_staged_types, filter_valid_keys
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.joins import union_all
from farehouse.operators.versions import add_scd2_columns
from farehouse.sources.raw import DRIVERS, STATUS_EVENTS
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, open_warehouse
from farehouse.streaming.feed import CATCH_UP, FeedConfig


def get_current_status(events: DataFrame) -> DataFrame:
    """Return each driver's latest event and last online time. Accepts batch or streaming input."""
    return (
        events.filter(is_valid_status_event())
        .groupBy("driver_id")
        .agg(
            F.max(F.struct("event_timestamp", "load_seq", "status", "event_id")).alias(
                "last"
            ),
            F.max(F.when(is_online_event(), F.col("event_timestamp"))).alias(
                "last_online_at"
            ),
        )
        .select(
            "driver_id",
            "last.status",
            "last.event_id",
            "last.event_timestamp",
            "last_online_at",
        )
    )


def stream_status_events_upsert(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
) -> DataFrame:
    """Upsert staged status events, including late-arriving ones.

    Incoming rows are deduplicated against existing rows by event ID, so
    ``live.status_events_live`` always matches a full rebuild.
    """
    target = open_warehouse(spark, warehouse).table("live", "status_events_live")

    def upsert_batch(batch_df: DataFrame, notes: Mapping) -> None:
        candidates = _union_with_stored_rows(batch_df, target, "event_id")
        deduplicated = get_first_per_key(
            candidates, ["event_id"], STATUS_EVENTS.staging_order
        )
        target.merge(deduplicated, ["event_id"], notes)

    events = filter_valid_keys(feed.read(spark, source, STATUS_EVENTS), STATUS_EVENTS)
    feed.run(
        cast_to_staged_types(events, STATUS_EVENTS, "load_seq"), target, upsert_batch
    )
    return target.read().drop("load_seq")


def stream_driver_current_status(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
) -> DataFrame:
    """Maintain each driver's latest status and last online time.

    A late event never overrides a newer one. Spark's streaming state holds one row per driver,
    and the rows updated by each batch are upserted into ``live.driver_status_board``.
    """
    target = open_warehouse(spark, warehouse).table("live", "driver_status_board")

    def upsert_batch(changed_drivers: DataFrame, notes: Mapping) -> None:
        target.merge(changed_drivers, ["driver_id"], notes)

    events = filter_valid_keys(feed.read(spark, source, STATUS_EVENTS), STATUS_EVENTS)
    feed.run(get_current_status(events), target, upsert_batch, mode="update")
    return target.read()


def stream_drivers_history(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the SCD Type 2 driver history from rows that may arrive out of order.

    Validity intervals are recomputed for the drivers in each batch, so a late version is inserted
    in order and shortens its predecessor. ``live.drivers_history_live`` matches a full rebuild.
    """
    history = open_warehouse(spark, warehouse).table("live", "drivers_history_live")

    def update_history(batch_df: DataFrame, notes: Mapping) -> None:
        versions = deduplicate_versions(
            _union_with_stored_rows(batch_df, history, "driver_id")
        )
        scd2_df = add_scd2_columns(versions, "driver_id").drop(
            "version_no", "is_current"
        )
        history.merge(scd2_df, VERSION_KEY, notes)

    feed.run(
        get_effective_dated_rows(feed.read(spark, source, DRIVERS)),
        history,
        update_history,
    )
    return history.read().drop("load_seq")


def _union_with_stored_rows(batch_df: DataFrame, target: Table, key: str) -> DataFrame:
    """Union the batch with the target's existing rows for the same keys."""
    return (
        union_all([target.matching(batch_df.select(key)), batch_df])
        if target.exists
        else batch_df
    )
