"""Backfill the mart totals of any number of past daily runs in a single pass.

Rebuilding staging for each day would scan the raw tables once per day. Instead, each row is
assigned to the first run in which it is visible, and counts until a later row with the same id
supersedes it. This yields signed deltas per run, whose cumulative sum gives each run's totals.
Every window partition holds at most one row per run, regardless of key skew. Data is partitioned
by id and the partition count scales with the row count, so task memory does not grow with history.
"""

from collections.abc import Iterable
from datetime import date, datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.business_dates import DAILY_RUN_TIME, FIRST_RUN_AT, LAST_BUSINESS_DAY
from farehouse.functions.columns import is_true, explode_structs, make_struct
from farehouse.functions.money import zero_if_null
from farehouse.functions.rides import (
    is_completed,
    is_extreme_surge,
    net_amount,
    is_successful_payment,
)
from farehouse.functions.times import DAY, TimeGrid, to_date
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import filter_valid_keys
from farehouse.operators.joins import union_all
from farehouse.operators.timeline import preceding_rows_frame
from farehouse.sources.raw import (
    DRIVERS,
    PAYMENTS,
    RIDERS,
    TRIPS,
    RawTable,
    is_visible_at,
)
from farehouse.sources.warehouse import Destination, open_warehouse

COUNT_COLUMNS = ("drivers", "riders", "trips", "completed_trips", "flagged_trips")
# Adaptive query execution sizes partitions by compressed bytes, but these narrow rows need many
# times that memory in a sort or aggregation, so partitions are sized by row count instead.
ROWS_PER_TASK = 200_000


def run_totals(tables: Tables, runs: TimeGrid) -> DataFrame:
    """Return one row per run, with mart totals computed from the raw rows visible to that run."""

    def read_arrivals(table: RawTable) -> DataFrame:
        visible_df = filter_valid_keys(tables[table.name], table).filter(
            is_visible_at(runs.last)
        )
        return visible_df.withColumn("run", runs.first_to_see("synced_at"))

    num_tasks = _estimate_num_tasks(tables[TRIPS.name], tables[PAYMENTS.name])
    fact_deltas_df = _compute_fact_deltas(
        _build_trip_states(read_arrivals(TRIPS), read_arrivals(PAYMENTS), num_tasks)
    )
    deltas_df = union_all(
        [
            fact_deltas_df.sparkSession.range(runs.count).toDF("run"),
            _count_first_arrivals(read_arrivals(DRIVERS), DRIVERS, "drivers"),
            _count_first_arrivals(read_arrivals(RIDERS), RIDERS, "riders"),
            fact_deltas_df,
        ]
    )
    return _compute_running_totals(
        deltas_df, [], [*COUNT_COLUMNS, "net_revenue"]
    ).select(
        runs.time_of("run").alias("run_at"),
        *COUNT_COLUMNS,
        zero_if_null("net_revenue").alias("net_revenue"),
    )


def elt_backfill_missed_runs(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    first_date: date = FIRST_RUN_AT.date(),
    last_date: date = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Backfill the mart totals that each missed daily run would have produced on schedule.

    A run includes only rows synced by 01:00 on its run date, so its totals do not depend on when
    the backfill executes. Results are written to ``operations.run_totals``, partitioned by date;
    partitions outside the date range are unchanged.
    """
    first_run_at, last_run_at = (
        datetime.combine(day, DAILY_RUN_TIME) for day in (first_date, last_date)
    )
    totals_df = run_totals(
        Tables(spark, source), TimeGrid(first_run_at, last_run_at, DAY)
    )
    table = open_warehouse(spark, warehouse).table("operations", "run_totals")
    table.replace_partitions(
        totals_df.withColumn("run_date", to_date("run_at")), "run_date"
    )
    return table.read().filter(to_date("run_at").between(first_date, last_date))


def _estimate_num_tasks(*input_dfs: DataFrame) -> int:
    """Return a task count targeting ``ROWS_PER_TASK`` rows each, with at least one task per core."""
    combined_df = union_all(df.select() for df in input_dfs)
    default_parallelism = combined_df.sparkSession.sparkContext.defaultParallelism
    return max(ceil(combined_df.count() / ROWS_PER_TASK), default_parallelism)


def _compute_running_totals(
    deltas_df: DataFrame, key: list[str], measures: Iterable[str], num_tasks: int = 1
) -> DataFrame:
    """Return the cumulative sums of ``measures`` for each ``key`` and run that has deltas."""
    run_window = Window.partitionBy(*key).orderBy("run")
    per_run_df = deltas_df.groupBy(*key, "run").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    per_run_df = per_run_df.repartition(num_tasks, *key)
    return per_run_df.withColumns(
        {name: F.zeroifnull(F.sum(name).over(run_window)) for name in measures}
    )


def _count_first_arrivals(
    arrivals_df: DataFrame, table: RawTable, count_column: str
) -> DataFrame:
    """Emit a +1 delta in ``count_column`` for each id, in the first run where it is visible."""
    first_runs_df = arrivals_df.groupBy(table.key).agg(F.min("run").alias("run"))
    return first_runs_df.select("run", F.lit(1).alias(count_column))


def _compute_staging_deltas(
    arrivals_df: DataFrame, table: RawTable, num_tasks: int, **measures: Column
) -> DataFrame:
    """Emit the ``measures`` of each newly staged row and negate those of the row it supersedes."""
    row_struct = F.struct(
        *table.staging_order, "trip_id", make_struct(**measures).alias("terms")
    )
    prior_runs_window = preceding_rows_frame(
        Window.partitionBy(table.key).orderBy("run")
    )
    upserts_df = (
        arrivals_df.groupBy(table.key, "run")
        .agg(F.min(row_struct).alias("best"))
        .repartition(num_tasks, table.key)
        .withColumn("holder", F.min("best").over(prior_runs_window))
        .filter(F.isnull("holder") | (F.col("best") < F.col("holder")))
    )
    delta_structs = [
        make_struct(sign=F.lit(1), row="best"),
        make_struct(sign=F.lit(-1), row="holder"),
    ]
    signed_measures = [
        (F.col("sign") * F.col(f"row.terms.{name}")).alias(name) for name in measures
    ]
    return (
        upserts_df.select("run", explode_structs(*delta_structs))
        .select("row.trip_id", "run", *signed_measures)
        .filter(F.col("trip_id") >= 0)
    )


def _build_trip_states(
    trips: DataFrame, payments: DataFrame, num_tasks: int
) -> DataFrame:
    """Return the state of each staged trip and its payments after every run that changes either."""
    trip_measures = {
        "trips": F.lit(1),
        "completed_trips": _one_if(is_completed()),
        "surged": _one_if(is_extreme_surge()),
    }
    payment_measures = {
        "attempts": F.lit(1),
        "successes": _one_if(is_successful_payment()),
        "net_revenue": F.when(is_successful_payment(), net_amount()),
    }
    deltas_df = union_all(
        [
            _compute_staging_deltas(trips, TRIPS, num_tasks, **trip_measures),
            _compute_staging_deltas(payments, PAYMENTS, num_tasks, **payment_measures),
        ]
    )
    states_df = _compute_running_totals(
        deltas_df, ["trip_id"], [*trip_measures, *payment_measures], num_tasks
    )
    return states_df.filter(F.col("trips") == 1)


def _compute_fact_deltas(states_df: DataFrame) -> DataFrame:
    """Return the per-run change in each trip's contribution to the totals."""
    attempts = F.col("attempts")
    all_payments_failed = (
        (F.col("completed_trips") == 1) & (attempts > 0) & (F.col("successes") == 0)
    )
    is_flagged = (F.col("surged") == 1) | (attempts > 1) | all_payments_failed
    run_window = Window.partitionBy("trip_id").orderBy("run")
    delta_columns = [
        (F.col(measure) - F.lag(measure, default=0).over(run_window)).alias(measure)
        for measure in ("trips", "completed_trips", "flagged_trips", "net_revenue")
    ]
    return states_df.withColumn("flagged_trips", _one_if(is_flagged)).select(
        "run", *delta_columns
    )


def _one_if(condition: Column) -> Column:
    return is_true(condition).cast("int")
