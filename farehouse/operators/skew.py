"""Salted joins for the lookups applied to every trip or payment.

Adaptive query execution splits a join partition only if it is both very large and several times
the size of the others. Below those thresholds, a corporate booking account or a retry storm can
still cause a straggler task. Salting distributes the hottest keys before the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join

SAMPLE_FRACTION = 0.01
# A hot key has at least 1 / HOT_KEY_PARTITIONS of the rows, which caps the hot keys per column. So
# salting adds at most (HOT_KEY_PARTITIONS + 1) * NUM_SALT_BUCKETS rows to a side with unique keys.
HOT_KEY_PARTITIONS = 256
NUM_SALT_BUCKETS = 256

# Maps each id column name to its hot key values.
HotKeys = Mapping[str, Sequence[int | str]]


def hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Detect the hot keys of each id column from a sample, most frequent first.

    Hot keys affect only a join's partitioning, never its result. So ``rows`` may be any table
    that is cheap to scan and has similar skew, such as the raw source of a staged table.
    """
    if not columns:
        return {}
    sample_df = rows.select(*columns).sample(SAMPLE_FRACTION, seed=0)
    frequency = F.col("count")
    sample_size = sample_df.select(F.count("*")).scalar()
    hot_key_counts = (
        sample_df.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .count()
        .filter(
            F.isnotnull("value")
            & (frequency > 1)
            & (frequency * HOT_KEY_PARTITIONS >= sample_size)
        )
        .collect()
    )
    ranked_keys = sorted(hot_key_counts, key=lambda key: (-key["count"], key.value))
    return {
        column: [key.value for key in ranked_keys if key.column == column]
        for column in columns
    }


def salted_lookup(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    hot: HotKeys,
    row_id: str,
    also: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Perform a ``lookup_join``, salting hot and null keys to spread them across many tasks.

    The salt is a hash of ``row_id``, so it is deterministic across task retries. The matching
    row of ``other`` is replicated once per salt bucket; all other keys use a single bucket.
    ``also`` lists additional join columns, such as those that the key is a hash of.
    """
    is_hot = F.isnull(key) | F.col(key).isin(*hot.get(key, ()))
    num_buckets = F.when(is_hot, NUM_SALT_BUCKETS).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(row_id), num_buckets))
    replicated_df = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, *also, "_salt"], how).drop(
        "_salt"
    )
