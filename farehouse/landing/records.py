"""Parse landed records against a declared schema and monitor schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import any_of
from farehouse.landing.payloads import (
    extract_scalar_text,
    with_all_fields,
    with_declared_fields,
)
from farehouse.landing.values import parse_value
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import get_staged_types
from farehouse.operators.concurrency import run_concurrently
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.joins import union_all
from farehouse.sources.raw import LANDING, PAYMENTS, TRIPS
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, open_warehouse

# Maps each ``source_table`` to the raw table that defines its expected payload schema.
DECLARED_SCHEMAS = {"trips": TRIPS, "payments": PAYMENTS}


def parse_records(landed: DataFrame, source_table: str) -> DataFrame:
    """Deduplicate and parse a source's records; invalid ones carry a ``reason`` and ``payload``."""
    column_types = get_staged_types(DECLARED_SCHEMAS[source_table])
    records = _deduplicate_records(landed.filter(F.col("source_table") == source_table))
    has_invalid_value = any_of(
        F.isnotnull(f"fields.{name}") & F.isnull(name) for name in column_types
    )
    reason = F.when(F.isnull("fields"), "malformed").when(
        has_invalid_value, "bad_value"
    )
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
    return (
        with_declared_fields(records, column_types)
        .withColumns(
            {
                name: extract_scalar_text(F.col(f"fields.{name}"))
                for name in column_types
            }
        )
        .withColumns(
            {
                name: parse_value(F.col(name), data_type)
                for name, data_type in column_types.items()
            }
        )
        .withColumn("reason", reason)
        .select(
            *column_types,
            "load_seq",
            "synced_at",
            "reason",
            rejected_payload.alias("payload"),
        )
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records, with the columns of a raw table."""
    return parsed.filter(F.isnull("reason")).drop("reason", "payload")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with the reason and payload needed to fix them."""
    return parsed.filter(F.isnotnull("reason")).select(
        "load_seq", "synced_at", "reason", "payload"
    )


def get_record_outcomes(valid_table: Table, rejects_table: Table) -> DataFrame:
    """Return every stored record with its outcome; typed columns are null unless it is 'ok'."""
    rejected_records = rejects_table.read().select(
        "load_seq", F.col("reason").alias("outcome")
    )
    valid_records = (
        valid_table.read().drop("synced_at").withColumn("outcome", F.lit("ok"))
    )
    return union_all([rejected_records, valid_records])


def profile_field_usage(landed: DataFrame) -> DataFrame:
    """Profile each source's top-level fields: declared or not, counts, and first and last sync."""
    is_declared = any_of(
        (F.col("source_table") == source_table)
        & F.col("field_name").isin(*table.columns)
        for source_table, table in DECLARED_SCHEMAS.items()
    )
    return (
        _explode_fields(with_all_fields(_deduplicate_records(landed)))
        .groupBy("source_table", "field_name")
        .agg(
            is_declared.alias("declared"),
            F.count("*").alias("records"),
            F.count_if("is_null").alias("null_values"),
            F.min("synced_at").alias("first_synced_at"),
            F.max("synced_at").alias("last_synced_at"),
        )
    )


def landing_trips_typed(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Store the landed trips as typed rows with UTC timestamps, and quarantine invalid records.

    Every record gets an outcome: 'malformed' if its payload is not one JSON object, 'bad_value'
    if a declared field cannot be parsed, else 'ok'. Missing fields are null and unknown ones are
    ignored. Writes to ``landing.landed_trips`` and ``quarantine.landed_trips_rejects``.
    """
    warehouse = open_warehouse(spark, warehouse)
    trips_table = warehouse.table("landing", "landed_trips")
    rejects_table = warehouse.table("quarantine", "landed_trips_rejects")
    parsed = materialize(parse_records(Tables(spark, source)[LANDING.name], "trips"))
    run_concurrently(
        spark,
        lambda: trips_table.replace(filter_valid_records(parsed)),
        lambda: rejects_table.replace(rejected(parsed)),
    )
    return get_record_outcomes(trips_table, rejects_table)


def landing_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report which fields the landed records contain, and when undeclared ones first appeared.

    Parsing ignores unknown fields, so a renamed field would otherwise only show up as nulls.
    """
    return profile_field_usage(Tables(spark, source)[LANDING.name])


def _deduplicate_records(landed: DataFrame) -> DataFrame:
    """Remove duplicate records caused by retried writes."""
    return get_first_per_key(landed, ["load_seq"], ["synced_at"])


def _explode_fields(records: DataFrame) -> DataFrame:
    """Explode to one row per record and ``field_name``, with ``is_null`` from its last value."""
    reversed_names = F.col("names_last_first")
    field_name = F.col("field.name")
    last_position = F.size(reversed_names) - F.array_position(
        reversed_names, field_name
    )
    # With a non-outer explode, Spark would infer a filter on ``fields`` and reparse each payload.
    exploded_fields = F.posexplode_outer("fields").alias("position", "field")
    return (
        records.withColumn("names_last_first", F.reverse("fields.name"))
        .withColumn(
            "has_repeats",
            F.size(F.array_distinct(reversed_names)) < F.size(reversed_names),
        )
        .select("*", exploded_fields)
        .filter(field_name.isNotNull())
        .filter(~F.col("has_repeats") | (F.col("position") == last_position))
        .withColumns({"field_name": field_name, "is_null": F.col("field.null") != ""})
    )
