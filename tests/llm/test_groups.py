"""Tests for skewed key handling and checkpoint cleanup."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from farehouse.llm.arrays import list_lengths
from farehouse.llm.groups import find_duplicate_keys, salted_join
from farehouse.llm.steps import SHUFFLE_CLEANUP_CONF, store, materialize_result
from tests.support.compare import rows
from tests.support.plans import (
    LARGE_DATA_SETTINGS,
    get_largest_task_share,
    get_physical_plan,
)


def test_salted_join_distributes_hot_key_across_tasks(spark, settings):
    settings(LARGE_DATA_SETTINGS)
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "IF(id % 3 = 0, 7, id % 5000) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "concat('name ', id) AS name")
    unsalted_df = skewed_df.join(lookup_df, "key", "left")
    salted_df = salted_join(
        skewed_df, lookup_df, skewed_df.groupBy("key").count(), "left"
    )
    assert rows(salted_df) == rows(unsalted_df)
    assert (
        get_largest_task_share(salted_df)
        < 1 / 12
        < 1 / 3
        < get_largest_task_share(unsalted_df)
    )


def test_find_duplicate_keys_returns_all_occurrences_without_skew(spark, settings):
    settings({**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": 16})
    id_col = F.col("id")
    keys = F.array(
        *map(F.xxhash64, (F.lit("hot"), id_col, id_col % 1999 - 5000, id_col % 7 - 9))
    )
    texts_df = spark.range(0, 3000, 1, 4).select(
        id_col.alias("text_no"), keys.alias("keys")
    )
    exploded_rows = rows(texts_df.select("text_no", F.explode("keys")))
    key_counts = Counter(key for _, key in exploded_rows)
    duplicates_df = find_duplicate_keys(
        texts_df,
        "keys",
        lambda batch: (batch.flatten().to_numpy(), list_lengths(batch)),
        0,
    )
    assert rows(duplicates_df) == [
        (text_no, key) for text_no, key in exploded_rows if key_counts[key] > 1
    ]
    assert get_largest_task_share(duplicates_df) < 1 / 12
    assert "hashpartitioning" not in get_physical_plan(duplicates_df)


def test_materialize_result_deletes_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    result_df = materialize_result(spark, lambda: store(store(spark.range(0, 3, 1, 1))))
    assert rows(result_df) == [(0,), (1,), (2,)]
    assert len(set(checkpoint_dir.rglob("*.parquet")) - files_before) == 1
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
