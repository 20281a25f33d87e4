"""Track when each record started and stopped failing the staging gate, for many runs in one pass.

Instead of staging each nightly run separately, each staged row gets a validity interval: from the
first run that sees it until a row with the same key and higher precedence arrives. Row-level
violations are constant within an interval; only a parent or a payment can appear or disappear.
Each window partition holds at most one row per run.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.business_dates import FIRST_RUN_AT, LAST_SYNC_AT
from farehouse.functions.columns import is_true, make_struct
from farehouse.functions.rides import is_completed, is_successful_payment
from farehouse.functions.times import DAY, TimeGrid
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import filter_valid_keys
from farehouse.operators.concurrency import map_concurrently
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.joins import union_all
from farehouse.operators.skew import hot_keys, salted_lookup
from farehouse.operators.timeline import preceding_rows_frame
from farehouse.quality.checks import Check, Relationship, RowCheck
from farehouse.quality.rules import HAS_PAYMENT, get_staging_checks
from farehouse.sources.raw import PAYMENTS, RAW_TABLES, TRIPS, RawTable
from farehouse.sources.scratch import materialize

VIOLATION_KEY = ["table_name", "column_name", "check_name", "record_id"]


def compute_staged_intervals(
    raw_df: DataFrame, table: RawTable, runs: TimeGrid
) -> DataFrame:
    """Return each row staged by any run, with its validity interval and failed row checks.

    The interval covers runs ``since`` (inclusive) to ``until`` (exclusive), and the last run sees
    all rows regardless of sync time. ``faults`` lists the failed checks. ``is_settled`` flags a
    completed trip or a successful payment.
    """
    failed_checks = [
        F.when(check.is_broken(), _build_check_struct(check))
        for check in get_staging_checks(table, RowCheck)
    ]
    is_settled = {TRIPS: is_completed(), PAYMENTS: is_successful_payment()}.get(
        table, F.lit(False)
    )
    versions = filter_valid_keys(raw_df, table).select(
        F.col(table.key).alias("record_id"),
        F.least(runs.first_to_see("synced_at"), F.lit(runs.count - 1)).alias("since"),
        F.struct(*table.staging_order).alias("order"),
        F.array_compact(F.array(*failed_checks)).alias("faults"),
        is_settled.alias("is_settled"),
        *(check.column for check in get_staging_checks(table, Relationship)),
    )
    record_window = Window.partitionBy("record_id").orderBy("since")
    return (
        get_first_per_key(versions, ["record_id", "since"], ["order"])
        .withColumn("to_beat", F.min("order").over(preceding_rows_frame(record_window)))
        .filter(F.isnull("to_beat") | (F.col("order") < F.col("to_beat")))
        .withColumn("until", F.lead("since", default=runs.count).over(record_window))
        .drop("order", "to_beat")
    )


def group_into_incidents(violations: DataFrame, runs: TimeGrid) -> DataFrame:
    """Group consecutive runs with the same violation into one incident (gaps and islands)."""
    island_id = F.col("run") - F.row_number().over(
        Window.partitionBy(*VIOLATION_KEY).orderBy("run")
    )
    next_run = F.max("run") + 1
    is_cleared = next_run < runs.count
    cleared_by = F.when(next_run == F.max("until"), "own_row").otherwise("related_row")
    return (
        violations.withColumn("streak", island_id)
        .groupBy(*VIOLATION_KEY, "streak")
        .agg(
            runs.time_of(F.min("run")).alias("opened_at"),
            F.count("*").cast("int").alias("failed_runs"),
            F.when(is_cleared, runs.time_of(next_run)).alias("cleared_at"),
            F.when(is_cleared, cleared_by).alias("cleared_by"),
        )
        .drop("streak")
    )


def gate_incident_log(
    spark: SparkSession,
    source: Source,
    first_run_at: datetime = FIRST_RUN_AT,
    last_run_at: datetime = LAST_SYNC_AT,
) -> DataFrame:
    """Return the periods during which each record failed each check of the nightly staging gate.

    ``cleared_by`` is 'own_row' if a later delivery replaced the record, or 'related_row' if another
    row, such as a late parent or payment, resolved it. Open incidents are the current violations.
    """
    tables = Tables(spark, source)
    runs = TimeGrid(first_run_at, last_run_at, DAY)

    def materialize_intervals(table: RawTable) -> tuple[str, DataFrame]:
        return table.staged_name, materialize(
            compute_staged_intervals(tables[table.name], table, runs)
        )

    return group_into_incidents(
        union_all(
            _find_violations(
                dict(map_concurrently(spark, materialize_intervals, RAW_TABLES))
            )
        ),
        runs,
    )


def _find_violations(intervals: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    """Yield DataFrames with one row per violation and ``run``, from each table's intervals."""
    since, until = F.col("since"), F.col("until")
    interval_runs = F.sequence(since, until - 1)
    for table in RAW_TABLES:
        df, relationships = intervals[table.staged_name], get_staging_checks(
            table, Relationship
        )
        yield _explode_by_run(
            df.withColumn("fault", F.explode("faults")), F.col("fault"), interval_runs
        )
        hot = hot_keys(df, *(check.column for check in relationships))
        for check in relationships:
            first_runs = intervals[check.parent].groupBy("record_id").agg(F.min(since))
            parent_df = first_runs.toDF(check.column, "known")
            child_df = df.dropna(subset=check.column)
            joined_df = salted_lookup(
                child_df, parent_df, check.column, hot, row_id="record_id"
            )
            orphan_until = F.least(until, "known")
            yield _explode_by_run(
                joined_df.filter(since < orphan_until),
                _build_check_struct(check),
                F.sequence(since, orphan_until - 1),
            )

    paid_intervals = (
        intervals[PAYMENTS.staged_name]
        .filter("is_settled")
        .groupBy(F.col("trip_id").alias("record_id"))
        .agg(F.collect_set(F.struct(since, until)).alias("paid"))
    )

    def is_unpaid_in(run: Column) -> Column:
        return ~is_true(
            F.exists(
                "paid",
                lambda interval: (interval.since <= run) & (run < interval.until),
            )
        )

    trips = (
        intervals[TRIPS.staged_name]
        .filter("is_settled")
        .join(paid_intervals, "record_id", "left")
    )
    yield _explode_by_run(
        trips, _build_check_struct(HAS_PAYMENT), F.filter(interval_runs, is_unpaid_in)
    )


def _build_check_struct(check: Check) -> Column:
    fields = {
        "table_name": check.table,
        "column_name": check.column,
        "check_name": check.name,
    }
    return make_struct(**{field: F.lit(value) for field, value in fields.items()})


def _explode_by_run(df: DataFrame, check: Column, runs: Column) -> DataFrame:
    exploded_df = df.select(
        check.alias("check"), "record_id", "until", F.explode(runs).alias("run")
    )
    return exploded_df.select("check.*", "record_id", "until", "run")
