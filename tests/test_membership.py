"""Key lookups in a large table shuffle roughly the matching rows rather than the full table."""

import pytest
from pyspark.sql import functions as F

from farehouse.operators import membership
from farehouse.operators.keys import KeySet
from tests.support.compare import rows
from tests.support.plans import LARGE_DATA_SETTINGS, count_shuffled_rows


@pytest.mark.parametrize("limit", [1, 20, 1000])
def test_semi_and_anti_joins_are_exact_at_any_filter_saturation(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(600).selectExpr(
        "nullif(id % 300, 0) AS a", "nullif(id % 2, 0) AS b", "id"
    )
    matched_df = df.filter("id % 5 = 0")
    keys_df = matched_df.select(F.col("a").cast("int"), "b")
    assert rows(membership.semi_join(df, keys_df, 120)) == rows(matched_df)
    assert rows(membership.anti_join(df, keys_df, 120)) == rows(
        df.filter("id % 5 <> 0")
    )


@pytest.mark.parametrize("limit", [100, 1000])
def test_sparse_keys_avoid_full_table_shuffle(
    spark, warehouse, settings, monkeypatch, limit
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_ROWS", limit)
    settings({**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": False})
    table = warehouse.table("marts", "example")
    keys_df = spark.range(0, 20_000, 100)
    table.replace(spark.range(20_000).withColumn("value", F.lit("old")))
    table.merge(keys_df.withColumn("value", F.lit("new")), ["id"])

    expected = [(key, "old" if key % 100 else "new") for key in range(20_000)]
    assert rows(table.read()) == expected
    assert rows(table.matching(keys_df)) == expected[::100]
    for result_df in (
        table.read(),
        table.matching(keys_df),
        KeySet(keys_df).select_from(table.read()),
    ):
        assert count_shuffled_rows(result_df) < 3_000
