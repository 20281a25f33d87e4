"""Approximate profiling of raw tables: one scan each, with fixed-size sketches to limit shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import make_struct
from farehouse.functions.sketches import distinct_sketch, merge_group
from farehouse.functions.times import truncate_to_month
from farehouse.models.registry import Source, Tables
from farehouse.operators.joins import union_all
from farehouse.sources.raw import RAW_TABLES, RawTable

# This many counters per driver who could qualify keeps the frequent-items sketch error below one
# eighth of the requested share. MAX_COUNTERS is the largest sketch size that Spark allows.
COUNTERS_PER_CANDIDATE = 40
MAX_COUNTERS = 1_000_000


def profile_columns(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Return one row per source column with its exact null count and approximate distinct count."""

    def build_partial_stats(column: str) -> Column:
        # Sketches only accept integers and strings, so hash the values to support every type.
        sketch = distinct_sketch(F.when(F.isnotnull(column), F.xxhash64(column)))
        return make_struct(nulls=F.count_if(F.isnull(column)), values=sketch).alias(
            column
        )

    def merge_partial_stats(column: str) -> Column:
        return make_struct(
            null_count=F.zeroifnull(F.sum(f"{column}.nulls")),
            distinct_values=F.hll_sketch_estimate(F.hll_union_agg(f"{column}.values")),
        ).alias(column)

    return (
        raw_df.groupBy(merge_group())
        .agg(F.count("*").alias("row_count"), *map(build_partial_stats, table.columns))
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            *map(merge_partial_stats, table.columns),
        )
        .unpivot("row_count", None, "column_name", "profile")
        .select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            "row_count",
            "profile.*",
        )
    )


def find_noisy_drivers(raw_events: DataFrame, min_share: float) -> DataFrame:
    """Return the drivers estimated to send at least ``min_share`` of each sync month's rows."""
    min_supported_share = COUNTERS_PER_CANDIDATE / MAX_COUNTERS
    if not min_supported_share <= min_share <= 1:
        raise ValueError(
            f"a sketch can only tell shares from {min_supported_share} to 1"
        )
    num_counters = int(COUNTERS_PER_CANDIDATE / min_share)
    top_k = int(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(driver_id, {num_counters})")
    top_drivers = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        raw_events.filter(F.isnotnull("driver_id"))
        .groupBy(truncate_to_month("synced_at").alias("sync_month"), merge_group())
        .agg(F.count("*").alias("month_rows"), sketch.alias("sketch"))
        .groupBy("sync_month")
        .agg(F.sum("month_rows").alias("month_rows"), top_drivers.alias("loudest"))
        .select("*", F.inline("loudest").alias("driver_id", "estimated_rows"))
        .filter(F.col("estimated_rows") >= min_share * F.col("month_rows"))
        .select("sync_month", "driver_id", "month_rows", "estimated_rows")
    )


def approx_raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every raw column with its null count and approximate distinct count.

    Row and null counts are exact; distinct counts are accurate to within a few percent.
    """
    tables = Tables(spark, source)
    return union_all(profile_columns(tables[table.name], table) for table in RAW_TABLES)


def approx_noisy_drivers(
    spark: SparkSession, source: Source, min_share: float = 0.0075
) -> DataFrame:
    """Find the drivers whose devices send an excessive share of each month's status events.

    Allowing for sketch error, the default threshold includes every driver with at least 1% of a
    month's rows and none with less than 0.5%.
    """
    return find_noisy_drivers(
        Tables(spark, source)["driver_status_events_raw"], min_share
    )
