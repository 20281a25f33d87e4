"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import ColumnOrName


def get_top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Nulls come first in ascending order and last in descending order. Spark applies the limit
    before and after the shuffle, so each input task sends at most ``n`` rows per key, regardless
    of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Tied rows should be identical."""
    return get_top_n_per_key(df, key, order_by, 1, "_place").drop("_place")
