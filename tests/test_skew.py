"""Test that joins stay correct and tasks stay balanced when one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from farehouse.operators.graph import find_nearest_seeds
from farehouse.operators.joins import lookup_join
from farehouse.operators.skew import hot_keys, salted_lookup
from farehouse.sources.raw import TRIPS
from farehouse.streaming.feed import CATCH_UP
from tests.support.compare import rows
from tests.support.plans import (
    LARGE_DATA_SETTINGS,
    get_largest_task_share,
    get_physical_plan,
    watching_writes,
)
from tests.support.tables import at, payment, trip

SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(
    params=["7", "-7", "NULL"], ids=["known key", "unknown key", "null key"]
)
def skewed(request, spark, settings):
    settings(LARGE_DATA_SETTINGS)
    key_expr = f"IF(id % 3 = 0, {request.param}, id % 5000) AS key"
    return spark.range(0, 60000, 1, 16).selectExpr("id", key_expr)


def test_salted_lookup_matches_left_join_and_balances_tasks(spark, skewed):
    lookup_df = spark.range(4000).selectExpr("id AS key", "concat('name ', id) AS name")
    unsalted_df = skewed.join(lookup_df, "key", "left").select("id", "key", "name")
    salted_df = salted_lookup(
        skewed, lookup_df, "key", hot_keys(skewed, "key"), row_id="id"
    )
    assert rows(salted_df) == rows(unsalted_df)
    assert get_largest_task_share(unsalted_df) > 1 / 3
    assert get_largest_task_share(salted_df) < 1 / 16


def test_incorrect_hot_keys_do_not_change_result(spark, skewed):
    lookup_df = spark.range(4000).selectExpr("nullif(id, 0) AS key", "id AS name")
    salted_df = salted_lookup(
        skewed, lookup_df, "key", {"key": [1, 2, 2**63 - 1]}, row_id="id"
    )
    assert rows(salted_df) == rows(lookup_join(skewed, lookup_df, ["key"]))


def test_hot_keys_are_detected_per_column_by_row_share(spark):
    df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 50) AS a",
        "IF(id % 100 = 0, -1, id % 5000) AS b",
        "id AS c",
    )
    detected = hot_keys(df, "a", "b", "c")
    assert (detected["a"][0], len(detected["a"]), detected["b"], detected["c"]) == (
        -1,
        51,
        [-1],
        [],
    )


@pytest.mark.parametrize(
    "name",
    [
        "trip_cancellation_model",
        "payment_failure_model",
        "double_charges",
        "trip_anomaly_scores",
    ],
)
def test_tasks_are_balanced_with_skewed_rider_trip_and_city_keys(job, settings, name):
    def skew_key(key, row_index):
        return 0 if row_index % 3 == 0 else key

    timestamps = {n: at(days=20, minutes=7 * n) for n in range(18_000)}
    trips = [
        trip(n, requested_at=ts, status="no_show" if n % 7 == 0 else "completed")
        | dict.fromkeys(("rider_id", "driver_id", "city_id"), skew_key(n // 2, n))
        for n, ts in timestamps.items()
    ]
    payments = [
        payment(n, skew_key(n // 3, n), created_at=ts) for n, ts in timestamps.items()
    ]
    settings(LARGE_DATA_SETTINGS)
    assert (
        get_largest_task_share(job(name, trips_raw=trips, payments_raw=payments))
        < 1 / 16
    )


def test_tasks_are_balanced_when_one_fraud_ring_contains_all_nodes(job, settings):
    trips = [
        trip(n, rider_id=n % 2 * n, driver_id=(1 - n % 2) * n, surge_multiplier=20)
        for n in range(6000)
    ]
    settings(LARGE_DATA_SETTINGS)
    rings_df = job("fraud_rings", trips_raw=trips, min_flagged_trips=1)
    assert rows(rings_df.groupBy("ring_id", "ring_size").count()) == [(0, 6001, 6001)]
    assert get_largest_task_share(rings_df) < 1 / 16


def test_tasks_are_balanced_with_high_degree_node(spark, settings):
    memberships_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS a", "id DIV 3 AS b"
    )
    task_shares = []

    def record_task_share(df):
        if "group" in df.columns and not df.isEmpty():
            task_shares.append(get_largest_task_share(df))

    settings(LARGE_DATA_SETTINGS)
    with watching_writes(record_task_share):
        assert find_nearest_seeds(memberships_df, spark.range(1)).count() == 40_001
    assert task_shares and max(task_shares) < 1 / 16


def test_aqe_splits_skewed_lookup_join_with_own_aggregate(settings, skewed):
    settings(SKEW_JOIN_SETTINGS)
    joined_df = lookup_join(
        skewed, skewed.groupBy("key").agg(F.min("id").alias("first_id")), ["key"]
    )
    assert joined_df.toArrow().num_rows == 60000
    assert "skew=true" in get_physical_plan(joined_df)
    assert get_largest_task_share(joined_df) < 1 / 16


def test_aqe_is_enabled_in_streaming_micro_batches(spark, messy, warehouse):
    target = warehouse.table("live", "riders")
    plans = []

    def process_batch(batch_df, metadata):
        plans.append(get_physical_plan(batch_df.groupBy("rider_id").count()))
        target.append(batch_df, metadata)

    CATCH_UP.run(CATCH_UP.read(spark, messy, TRIPS), target, process_batch)
    assert plans and all(plan.startswith("AdaptiveSparkPlan") for plan in plans)
