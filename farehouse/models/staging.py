"""Staging: drop invalid ids, deduplicate by id and cast types. Values are otherwise unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from farehouse.functions.columns import ColumnOrName
from farehouse.functions.money import AMOUNT_TYPE
from farehouse.functions.times import format_timestamp
from farehouse.operators.dedup import get_first_per_key
from farehouse.sources.raw import DRIVERS, RawTable


def get_staged_types(table: RawTable) -> dict[str, str]:
    """Map each source column to its staged data type."""
    return {
        column: AMOUNT_TYPE if data_type.startswith("DECIMAL") else data_type
        for column, data_type in table.columns.items()
    }


def cast_to_staged_types(
    rows: DataFrame, table: RawTable, *extra_columns: ColumnOrName
) -> DataFrame:
    """Select the source columns cast to their staged types, followed by ``extra_columns``."""
    columns = [
        _cast_column(column, rows.schema[column].dataType, data_type)
        for column, data_type in get_staged_types(table).items()
    ]
    return rows.select(*columns, *extra_columns)


def filter_valid_keys(rows: DataFrame, table: RawTable) -> DataFrame:
    """Drop rows whose id is null or negative."""
    return rows.filter(F.col(table.key) >= 0)


def stage(rows: DataFrame, table: RawTable) -> DataFrame:
    """Keep the earliest row per valid id; null timestamps sort first and load order breaks ties.

    Later corrections of a record are deliberately ignored. Casting comes last, so the sort and
    shuffle operate on the narrower raw decimals.
    """
    deduplicated_df = get_first_per_key(
        filter_valid_keys(rows, table), [table.key], table.staging_order
    )
    return cast_to_staged_types(deduplicated_df, table)


def build_snapshot_source(raw_drivers_df: DataFrame) -> DataFrame:
    """Return drivers with valid ids, keeping duplicates, with second-precision timestamp strings."""
    drivers_df = cast_to_staged_types(
        filter_valid_keys(raw_drivers_df, DRIVERS), DRIVERS
    )
    return drivers_df.withColumns(
        {column: format_timestamp(column) for column in ("created_at", "updated_at")}
    )


def _cast_column(column: str, source_type: DataType, target_type: str) -> ColumnOrName:
    if source_type.simpleString().upper() == target_type:
        return column
    if target_type == "BIGINT" and isinstance(source_type, FractionalType):
        # Round fractional ids half away from zero; a plain cast would truncate them.
        return F.round(column).cast(target_type).alias(column)
    return F.col(column).cast(target_type)
