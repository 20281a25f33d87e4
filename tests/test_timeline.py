from random import Random

import pytest
from pyspark.sql import functions as F

from farehouse.operators.timeline import (
    FirstAfter,
    MaxBefore,
    LastBefore,
    SumBefore,
    PartitionSum,
    as_of_join,
    add_window_measures,
)
from tests.support.compare import rows
from tests.support.plans import LARGE_DATA_SETTINGS


def make_measures():
    return {
        "previous": LastBefore("value"),
        "following": FirstAfter("value"),
        "peak": MaxBefore("value"),
        "so_far": SumBefore("value"),
        "members": PartitionSum(F.lit(1)),
    }


def compute_with_native_window(df, partition_clause):
    asc_window = f"{partition_clause} ORDER BY time, id"
    preceding_window = f"{asc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    desc_window = f"{partition_clause} ORDER BY time DESC, id DESC"
    following_window = f"{desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return df.selectExpr(
        "*",
        f"last(value, true) OVER ({preceding_window})",
        f"last(value, true) OVER ({following_window})",
        f"max(value) OVER ({preceding_window})",
        f"coalesce(sum(value) OVER ({preceding_window}), 0)",
        f"count(*) OVER ({partition_clause})",
    )


def timeline(
    spark, num_rows, key, time="nullif(pmod(xxhash64(id), 50), 0)", one_value_in=3
):
    value = f"IF(pmod(xxhash64(id, 1), {one_value_in}) = 0, pmod(xxhash64(id, 2), 999) - 400, NULL)"
    columns = ["id", f"{key} AS key", f"{time} AS time", f"{value} AS value"]
    return spark.range(num_rows).selectExpr(*columns)


@pytest.mark.parametrize("one_value_in", [3, 2000])
@pytest.mark.parametrize(
    "key",
    ["id DIV 4", "IF(id % 3 = 0, -1, id DIV 9)", "IF(id % 3 = 0, NULL, id % 2)"],
    ids=["small keys", "one hot key", "hot null key"],
)
def test_window_measures_match_native_window(spark, key, one_value_in):
    df = timeline(spark, 12000, key, one_value_in=one_value_in)
    result_df = add_window_measures(df, "key", ["time", "id"], **make_measures())
    assert rows(result_df) == rows(compute_with_native_window(df, "PARTITION BY key"))


@pytest.mark.parametrize("size", [0, 1, 9, 300_000])
def test_window_measures_without_partition_key(spark, size):
    df = timeline(spark, size, "0")
    assert rows(
        add_window_measures(df, None, ["time", "id"], **make_measures())
    ) == rows(compute_with_native_window(df, ""))


def test_window_measures_with_thousands_of_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr("farehouse.operators.timeline.MIN_SAMPLES", 1_000_000)
    df = timeline(spark, 100_000, "IF(id % 10 = 0, id, -1)")
    result_df = add_window_measures(df, "key", ["time", "id"], **make_measures())
    assert rows(result_df) == rows(compute_with_native_window(df, "PARTITION BY key"))


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["spread over time", "all in one instant"]
)
def test_hot_key_is_distributed_across_tasks(spark, settings, time):
    settings(LARGE_DATA_SETTINGS)
    df = timeline(spark, 60000, "IF(id % 3 = 0, -1, id DIV 9)", time)
    result_df = add_window_measures(
        df, "key", ["time", "id"], place=SumBefore(F.lit(1))
    )
    by_task = result_df.selectExpr("spark_partition_id() AS task", "place").groupBy(
        "task"
    )
    task_stats = (
        by_task.agg({"*": "count", "place": "max"})
        .select("count(1)", "max(place)")
        .collect()
    )
    assert max(max_position for _, max_position in task_stats) == 19999
    assert max(row_count for row_count, _ in task_stats) < 60000 / 7


def test_as_of_join_matches_latest_state_for_each_row(spark):
    rng = Random(3)

    def generate_records(count):
        keys = [None, 1, 1, 1, 2, 3, 4]
        times = [None, *range(40)]
        return [
            (rng.choice(keys), rng.choice(times), row_no) for row_no in range(count)
        ]

    lookups = generate_records(900)
    states = generate_records(200)
    joined_df = as_of_join(
        spark.createDataFrame(lookups, "key LONG, asked LONG, row_no LONG"),
        spark.createDataFrame(states, "key LONG, since LONG, state_no LONG"),
        "key",
        ("asked", "row_no"),
        ("since", "state_no"),
    )

    def get_latest_state(key, as_of):
        candidates = [state for state in states if None not in (*state, as_of)]
        return max(
            (s[1:] for s in candidates if s[0] == key and s[1] <= as_of),
            default=(None, None),
        )

    assert rows(joined_df, "row_no", "since", "state_no") == [
        (row_no, *get_latest_state(key, as_of)) for key, as_of, row_no in lookups
    ]
