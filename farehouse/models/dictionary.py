"""Data dictionary with descriptions, quality checks and lineage for stored tables and columns."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.registry import MODELS, Source, get_stored_table
from farehouse.operators.joins import union_all
from farehouse.plans.refresh import ALL_TABLES, measure, warehouse_full_refresh
from farehouse.quality.rules import STAGING_CHECKS
from farehouse.sources.literals import create_literal_df
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, Warehouse, open_warehouse

ENTRY_SCHEMA = (
    "layer STRING, table_name STRING, column_name STRING, column_no INT, data_type STRING, "
    "raw_sources STRING, checks STRING, table_description STRING, column_description STRING"
)


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each model table that exists in the warehouse."""
    tables = {name: get_stored_table(warehouse, name) for name in ALL_TABLES}
    entries = [
        entry for name, table in tables.items() for entry in _entries(name, table)
    ]
    entries_df = create_literal_df(warehouse.spark, entries, ENTRY_SCHEMA)
    table_stats = union_all(
        measure(table, table_name=name) for name, table in tables.items()
    )
    return entries_df.join(table_stats, "table_name").select(
        *entries_df.columns, "row_count"
    )


def warehouse_data_dictionary(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    rebuild: bool = True,
) -> DataFrame:
    """List the columns of all layers with their description, type, checks and raw sources.

    Descriptions and types are read from the stored table metadata, which every build writes.
    If ``rebuild`` is false, the existing warehouse is listed without a refresh.
    """
    warehouse = open_warehouse(spark, warehouse)
    if rebuild:
        warehouse_full_refresh(spark, source, warehouse)
    return build_data_dictionary(warehouse)


def _entries(name: str, table: Table) -> Iterator[dict]:
    checks = [check for check in STAGING_CHECKS if check.table == name]
    for position, field in enumerate(
        table.read().schema if table.exists else (), start=1
    ):
        check_names = sorted(
            check.name for check in checks if check.column == field.name
        )
        yield {
            "layer": MODELS[name].layer,
            "table_name": name,
            "column_name": field.name,
            "column_no": position,
            "data_type": field.dataType.simpleString(),
            "raw_sources": ",".join(sorted(MODELS[name].raw_sources)),
            "checks": ",".join(check_names) or None,
            "table_description": table.notes.get("description"),
            "column_description": field.metadata.get("comment"),
        }
