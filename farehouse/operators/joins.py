"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import all_of


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe, many-to-one join of ``df`` to ``lookup_df`` on ``key``.

    Neither side needs to be small. Spark broadcasts ``lookup_df`` if its size allows; otherwise,
    adaptive query execution (AQE) splits skewed partitions across many tasks. AQE only does so
    when both sides are shuffled for this join alone, not when the join reuses the shuffle of an
    aggregation or deduplication on the same key. Null-safe equality hashes keys differently,
    so this join never reuses such a shuffle.
    """
    key_aliases = {column: f"_other_{column}" for column in key}
    join_condition = all_of(
        F.equal_null(column, alias) for column, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
