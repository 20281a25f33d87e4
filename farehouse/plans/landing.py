"""Load landed JSON records into the marts together with the rows of the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import is_true
from farehouse.landing.records import (
    DECLARED_SCHEMAS,
    filter_valid_records,
    rejected,
    parse_records,
)
from farehouse.models.marts import build_lifetime_dimensions, build_trip_facts
from farehouse.models.registry import Source, Tables, store
from farehouse.models.staging import cast_to_staged_types, filter_valid_keys
from farehouse.operators.concurrency import map_concurrently, run_concurrently
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.joins import union_all
from farehouse.operators.skew import hot_keys, salted_lookup
from farehouse.sources.raw import LANDING, TRIPS, RawTable
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Destination, open_warehouse


def stage_raw_and_landed(
    raw_df: DataFrame, landed_df: DataFrame, table: RawTable
) -> DataFrame:
    """Union raw and landed rows and deduplicate to the earliest row per valid key.

    Raw rows take precedence on ties. The ``is_landed`` column records each row's origin.
    """
    combined_df = union_all(
        cast_to_staged_types(
            df, table, "load_seq", F.lit(df is landed_df).alias("is_landed")
        )
        for df in (raw_df, landed_df)
    )
    order_by = [table.time_column, "is_landed", "load_seq"]
    return get_first_per_key(
        filter_valid_keys(combined_df, table), [table.key], order_by
    )


def landing_to_marts_run(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Publish the marts from raw and landed rows and return the outcome of each landed record.

    The ``fate`` column is 'unknown_table', 'malformed' or 'bad_value' if the record could not be
    parsed, 'bad_id' or 'superseded' if staging dropped it, 'no_trip' for a payment of an unknown
    trip, and 'published' otherwise. Published records include the current mart measures for
    their trip, driver and rider. Quality gates are not run.
    """
    warehouse, tables = open_warehouse(spark, warehouse), Tables(spark, source)
    landed_df = tables[LANDING.name]

    def stage_table(source_table: str) -> DataFrame:
        table = DECLARED_SCHEMAS[source_table]
        parsed_df = materialize(parse_records(landed_df, source_table))
        staged_df = stage_raw_and_landed(
            tables[table.name], filter_valid_records(parsed_df), table
        )
        quarantine_table = warehouse.table(
            "quarantine", f"landed_{source_table}_rejects"
        )
        outcomes, *_ = run_concurrently(
            spark,
            lambda: materialize(
                _classify_staging_outcomes(parsed_df, staged_df, table)
            ),
            lambda: store(
                warehouse, table.staged_name, staged_df.select(*table.columns), run_no
            ),
            lambda: quarantine_table.replace(rejected(parsed_df)),
        )
        return outcomes.withColumn("source_table", F.lit(source_table))

    with warehouse.exclusive_run("landing_to_marts_run") as run_no:
        outcomes = union_all(map_concurrently(spark, stage_table, DECLARED_SCHEMAS))
        built_tables = Tables(spark, warehouse)
        facts = build_trip_facts(
            built_tables["stg_trips"], built_tables["stg_payments"]
        )
        store(warehouse, "facts_trips", facts, run_no)
        dimension_inputs = tables["stg_drivers"], tables["stg_riders"]
        dimensions = build_lifetime_dimensions(
            built_tables["facts_trips"], *dimension_inputs
        )
        map_concurrently(
            spark,
            lambda name: store(warehouse, name, dimensions[name], run_no),
            dimensions,
        )
        enriched_df = _add_trip_measures(outcomes, built_tables)
    unknown_table_df = landed_df.filter(
        ~F.col("source_table").isin(*DECLARED_SCHEMAS)
    ).select("load_seq", "source_table")
    return union_all(
        [
            enriched_df,
            unknown_table_df.distinct().withColumn("fate", F.lit("unknown_table")),
        ]
    )


def _classify_staging_outcomes(
    parsed_df: DataFrame, staged_df: DataFrame, table: RawTable
) -> DataFrame:
    """Return each record's drop reason as ``fate``, or its ``trip_id`` if it was staged."""
    drop_reason = (
        F.when(F.isnotnull("reason"), F.col("reason"))
        .when(~is_true(F.col(table.key) >= 0), "bad_id")
        .when(F.isnull("is_landed"), "superseded")
    )
    staged_landed_df = staged_df.filter("is_landed").select("load_seq", "is_landed")
    trip_id = F.when(drop_reason.isNull(), F.col("trip_id"))
    return parsed_df.join(staged_landed_df, "load_seq", "left").select(
        "load_seq", drop_reason.alias("fate"), trip_id.alias("trip_id")
    )


def _add_trip_measures(outcomes: DataFrame, built_tables: Tables) -> DataFrame:
    trip_columns = (
        "driver_id",
        "rider_id",
        "actual_fare",
        "net_revenue",
        F.lit(True).alias("has_trip"),
    )
    marts = {
        "trip_id": built_tables["facts_trips"].select("trip_id", *trip_columns),
        "driver_id": built_tables["dim_drivers"].select(
            "driver_id", "driver_lifetime_trips"
        ),
        "rider_id": built_tables["dim_riders"].select(
            "rider_id", "rider_lifetime_value"
        ),
    }
    hot = {
        **hot_keys(outcomes, "trip_id"),
        **built_tables.hot_keys(TRIPS, "driver_id", "rider_id"),
    }
    for join_key, mart in marts.items():
        outcomes = salted_lookup(outcomes, mart, join_key, hot, row_id="load_seq")
    publish_outcome = F.when(F.col("has_trip"), "published").otherwise("no_trip")
    return outcomes.select(
        "load_seq",
        "source_table",
        F.coalesce("fate", publish_outcome).alias("fate"),
        F.when(F.col("has_trip"), F.col("trip_id")).alias("trip_id"),
        "actual_fare",
        "net_revenue",
        "driver_lifetime_trips",
        "rider_lifetime_value",
    )
