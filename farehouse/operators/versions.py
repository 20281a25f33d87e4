"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` until ``valid_to``.

``valid_to`` is exclusive, and is 9999-12-31 for the open (current) version.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import explode_structs
from farehouse.functions.times import timestamp
from farehouse.operators.timeline import FirstAfter, SumBefore, add_window_measures

OPEN_END_DATE = date(9999, 12, 31)


def is_open() -> Column:
    """Return a predicate that matches current versions."""
    return F.col("valid_to") == timestamp(OPEN_END_DATE)


def add_scd2_columns(versions_df: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``, ``version_no`` and ``is_current``; (key, ``valid_from``) must be unique."""
    windowed_df = add_window_measures(
        versions_df,
        key,
        ["valid_from"],
        ends=FirstAfter("valid_from"),
        earlier=SumBefore(F.lit(1)),
    )
    return windowed_df.select(
        *versions_df.columns,
        F.coalesce("ends", timestamp(OPEN_END_DATE)).alias("valid_to"),
        (F.col("earlier") + 1).alias("version_no"),
        F.isnull("ends").alias("is_current"),
    )


def compute_snapshot_changes(
    history_df: DataFrame | None, snapshot_df: DataFrame, key: str
) -> DataFrame:
    """Return the versions that a snapshot opens or closes, to upsert on key and ``valid_from``.

    ``snapshot_df`` has one row per non-null key. A row opens a version if its key is new or its
    ``valid_from`` is later than that of the current version, which is then closed. Keys missing
    from the snapshot stay open.
    """
    new_versions_df = snapshot_df.withColumn("valid_to", timestamp(OPEN_END_DATE))
    if history_df is None:
        return new_versions_df
    version = F.struct(*new_versions_df.columns)
    current_df = history_df.filter(is_open()).select(key, version.alias("_open"))
    closed_version = F.col("_open").withField("valid_to", F.col("valid_from"))
    return (
        new_versions_df.join(current_df, key, "left")
        .filter(F.isnull("_open") | (F.col("valid_from") > F.col("_open.valid_from")))
        .select(explode_structs(version, closed_version))
        .dropna(subset=key)
    )
