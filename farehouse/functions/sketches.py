"""Fixed-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.columns import ColumnOrName

# 2**14 registers take 16 KB at most and give a standard error of 0.8%.
REGISTER_BITS = 14
MERGE_GROUPS = 1000


def distinct_sketch(value: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null integer or string values."""
    return F.hll_sketch_agg(value, REGISTER_BITS)


def merge_group() -> Column:
    """Return a pre-aggregation key, so that no single task merges every partition's sketches."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
