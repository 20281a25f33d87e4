"""Helpers for inspecting Spark query plans and execution metrics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# Makes Spark plan small test tables as it would plan large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}
# Physical operators that evaluate every pair of rows or send rows to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df`` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(df: DataFrame) -> set[str]:
    """Return the ``UNSCALABLE_OPERATORS`` that appear in the physical plan."""
    plan = get_physical_plan(df)
    return {operator for operator in UNSCALABLE_OPERATORS if operator in plan}


@contextmanager
def watching_writes(look_at: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``look_at`` on each DataFrame before any thread writes it to a table or scratch space."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        look_at(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect ``df`` and count the shuffle records written. Adaptive execution must be disabled."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()
