"""Check the core models' physical plans for unnecessary scans, shuffles and broadcasts."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from farehouse.jobs import JOBS
from farehouse.models.registry import MODELS, Tables, get_stored_table
from farehouse.plans import backfill
from farehouse.quality.checks import RowCheck, run_checks
from farehouse.quality.rules import SOURCE_CHECKS
from farehouse.reports.revenue import top_drivers_by_revenue
from farehouse.sources.raw import RAW_TABLES
from tests.support.compare import assert_tables_equal, run_reference_sql
from tests.support.plans import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    find_unscalable_operators,
    watching_writes,
)
from tests.support.tables import NOON, payment, trip


@pytest.fixture
def tables(spark, messy, settings):
    settings({**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": 1000})
    return Tables(spark, messy)


def test_staging_pushes_down_id_filter_and_deduplicates_before_shuffle(tables):
    _, before_shuffle = get_physical_plan(tables["stg_trips"]).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "GreaterThanOrEqual(trip_id,0)" in before_shuffle


def test_fact_table_shuffles_trips_once(tables):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(tables["facts_trips"])
    )
    assert shuffle_keys == ["trip_id", "trip_id", "payment_id"]


@pytest.mark.parametrize("name", MODELS)
def test_no_model_forces_broadcast_or_single_partition(tables, name):
    assert not re.search("Broadcast|SinglePartition", get_physical_plan(tables[name]))


@pytest.mark.usefixtures("tables")
def test_report_prunes_columns_and_uses_top_k_sort(spark, messy):
    plan = get_physical_plan(top_drivers_by_revenue(spark, messy))
    (trips_read_schema,) = re.findall(r"ReadSchema: struct<(trip_id.*)>", plan)
    required_columns = ["trip_id", "driver_id", "status", "created_at", "load_seq"]
    assert re.findall(r"(\w+):", trips_read_schema) == required_columns
    assert "TakeOrderedAndProject" in plan


def test_checks_share_scans_and_avoid_joins(tables):
    row_checks = [check for check in SOURCE_CHECKS if isinstance(check, RowCheck)]
    assert get_physical_plan(run_checks(row_checks, tables)).count("FileScan") == len(
        RAW_TABLES
    )
    assert "Join" not in get_physical_plan(run_checks(SOURCE_CHECKS, tables))


@pytest.mark.parametrize("name", ["trips_wide_export"])
def test_star_schema_stages_trips_once(spark, messy, name):
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        plans.append(get_physical_plan(JOBS[name](spark, messy)))
    assert len(re.findall("ReadSchema: struct<trip_id.*", "".join(plans))) > 1
    assert len(re.findall(r"WindowGroupLimit \[trip_id.*Final", "".join(plans))) == 1


@pytest.mark.usefixtures("tables")
def test_fact_files_are_clustered_by_date(spark, small, warehouse):
    JOBS["facts_trips"](spark, small, warehouse)
    files = list(
        Path(*get_stored_table(warehouse, "facts_trips").paths).glob("*.parquet")
    )
    dates_per_file = [
        pq.read_table(file)["requested_at"].to_pandas().dropna().dt.date
        for file in files
    ]
    assert len(files) == 32
    assert sum(
        dates.min() <= NOON.date() <= dates.max() for dates in dates_per_file
    ) in (1, 2)


def test_detects_cross_join_in_materialized_model(spark, messy, monkeypatch):
    model = MODELS["stg_cities"]
    unscalable_operators = set()
    cross_join_model = replace(
        model, build=lambda raw_df: model.build(raw_df).crossJoin(raw_df.select())
    )
    monkeypatch.setitem(MODELS, model.name, cross_join_model)
    with watching_writes(
        lambda df: unscalable_operators.update(find_unscalable_operators(df))
    ):
        result_df = JOBS["dim_cities"](spark, messy)
    assert unscalable_operators and not find_unscalable_operators(result_df)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_backfill_partitions_scale_with_input_size(
    spark, source, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(backfill, "ROWS_PER_TASK", 10)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    plans = []
    ids = range(5 * num_tasks)
    folder = source(
        trips_raw=[trip(n) for n in ids], payments_raw=[payment(n + 7, n) for n in ids]
    )
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        totals_df = backfill.elt_backfill_missed_runs(spark, folder)
    partition_keys = re.findall(
        rf"hashpartitioning\((\w+)#\w+, {num_tasks}\), REPARTITION_BY_NUM", plans[0]
    )
    assert partition_keys == ["trip_id", "trip_id", "payment_id"]
    assert_tables_equal(
        totals_df, run_reference_sql(folder, "elt_backfill_missed_runs")
    )
