"""Parse landing records into typed rows as they arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.landing.records import (
    filter_valid_records,
    get_record_outcomes,
    rejected,
    parse_records,
)
from farehouse.operators.keys import KeySet, cluster_by_range
from farehouse.sources.raw import LANDING
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, open_warehouse
from farehouse.streaming.feed import CATCH_UP, FeedConfig


def stream_landing_payments(
    spark: SparkSession,
    source: str,
    warehouse: Destination = None,
    feed: FeedConfig = CATCH_UP,
) -> DataFrame:
    """Parse and append each landed payment exactly once, quarantining those that fail to parse.

    Records follow the same parsing rules as landed trips, however late they arrive. Valid records
    go to ``landing.landed_payments``; rejects go to ``quarantine.landed_payments_rejects`` with
    their payload and rejection reason.
    """
    warehouse = open_warehouse(spark, warehouse)
    payments = warehouse.table("landing", "landed_payments")
    rejects = warehouse.table("quarantine", "landed_payments_rejects")

    def append_batch(batch_df: DataFrame, notes: Mapping) -> None:
        parsed = materialize(parse_records(batch_df, "payments"))
        rejects.append(_filter_unseen_records(rejected(parsed), rejects))
        payments.append(
            cluster_by_range(
                _filter_unseen_records(filter_valid_records(parsed), payments),
                "load_seq",
            ),
            notes,
        )

    raw_payments = feed.read(spark, source, LANDING).filter(
        F.col("source_table") == "payments"
    )
    feed.run(raw_payments, payments, append_batch)
    return get_record_outcomes(payments, rejects)


def _filter_unseen_records(records: DataFrame, table: Table) -> DataFrame:
    """Drop records whose ``load_seq`` is already in the table.

    A retried write may duplicate a record in any later file, so a watermark is not sufficient.
    """
    if not table.exists:
        return records
    existing = table.read().filter(KeySet(records.select("load_seq")).nearby())
    return records.join(existing, "load_seq", "anti").select(records.columns)
