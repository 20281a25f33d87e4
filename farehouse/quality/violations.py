"""Reports of the records and values that fail data quality checks, for use in remediation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.models.registry import Source, Tables
from farehouse.operators.joins import union_all
from farehouse.quality.checks import AcceptedValues, NotNull, Relationship, mark_orphans
from farehouse.quality.rules import ACCEPTED_VALUES, PARENT_TABLES, get_staging_checks
from farehouse.sources.raw import RAW_TABLES, RawTable


def find_null_values(staged_df: DataFrame, table: RawTable) -> DataFrame:
    """Return one row for each null value in a record's required columns."""
    null_flags = {
        check.column: F.when(check.is_broken(), True)
        for check in get_staging_checks(table, NotNull)
    }
    return _find_column_violations(staged_df, table, null_flags, "is_null").drop(
        "is_null"
    )


def find_unaccepted_values(staged_df: DataFrame, table: RawTable) -> DataFrame:
    """Return each column's unaccepted values with their row count and lowest record id."""
    bad_values = {
        check.column: F.when(check.is_broken(), F.col(check.column))
        for check in get_staging_checks(table, AcceptedValues)
    }
    return (
        _find_column_violations(staged_df, table, bad_values, "bad_value")
        .groupBy("table_name", "column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"), F.min("record_id").alias("first_record_id")
        )
    )


def find_orphan_references(tables: Tables, table: RawTable) -> DataFrame:
    """Return one row per staged record and foreign key that references a missing parent."""
    relationships = get_staging_checks(table, Relationship)
    hot = tables.hot_keys(table, *(check.column for check in relationships))
    flagged_df = mark_orphans(tables[table.staged_name], relationships, tables, hot)
    missing_ids = {
        check.column: F.when(F.col(f"orphan_{check.column}"), F.col(check.column))
        for check in relationships
    }
    return _find_column_violations(flagged_df, table, missing_ids, "missing_id")


def find_duplicate_keys(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct versions.

    Versions are compared on the source columns only.
    """
    versions = raw_df.dropna(subset=table.key).groupBy(*table.columns).count()
    return (
        versions.groupBy(
            F.lit(table.name).alias("table_name"), F.col(table.key).alias("record_id")
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def dq_null_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the staged records with nulls in required columns, one row per null value."""
    tables = Tables(spark, source)
    return union_all(
        find_null_values(tables[table.staged_name], table) for table in RAW_TABLES
    )


def dq_unaccepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the values in the staged tables that are not among their column's accepted values.

    Each is reported with an example record id and left unmodified, so that case and whitespace
    issues are visible.
    """
    tables = Tables(spark, source)
    return union_all(
        find_unaccepted_values(tables[table.staged_name], table)
        for table in ACCEPTED_VALUES
    )


def dq_orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List the staged records that reference a missing driver, rider, city or trip.

    The parent may just be arriving late, so a violation can resolve without intervention.
    """
    tables = Tables(spark, source)
    return union_all(find_orphan_references(tables, table) for table in PARENT_TABLES)


def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys in the raw tables, distinguishing exact duplicates from conflicts.

    A single version means the record was only redelivered. Multiple versions mean that staging
    had to choose between conflicting rows.
    """
    tables = Tables(spark, source)
    return union_all(
        find_duplicate_keys(tables[table.name], table) for table in RAW_TABLES
    )


def _find_column_violations(
    staged_df: DataFrame,
    table: RawTable,
    violation_exprs: Mapping[str, Column],
    value_column: str,
) -> DataFrame:
    """Return one row per record and column whose violation expression is non-null, in one scan."""
    violation_columns = [expr.alias(column) for column, expr in violation_exprs.items()]
    id_columns = [
        F.lit(table.staged_name).alias("table_name"),
        F.col(table.key).alias("record_id"),
    ]
    return (
        staged_df.select(*id_columns, *violation_columns)
        .unpivot(["table_name", "record_id"], None, "column_name", value_column)
        .filter(F.isnotnull(value_column))
    )
