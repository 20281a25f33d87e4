"""Skew-resistant window functions that split a hot key's ordered rows across tasks.

A plain window sorts all rows of a key in one task, which fails when a single device produces a
third of the feed. ``add_window_measures`` gives the same results in three steps:

1. A size-bounded sample identifies the hot keys and the boundaries that split each of them
   into blocks of consecutive rows.
2. Each such block is aggregated to one summary row, and a window over the summaries computes
   the values that each block inherits from the others.
3. A window runs within each block, and its result is combined with the inherited values.

Boundaries are based on row counts rather than time intervals, so a one-second burst is split as
evenly as a busy year. Sampling affects only the partitioning; every row contributes to the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farehouse.functions.columns import ColumnOrName, as_column
from farehouse.operators.joins import lookup_join, union_all
from farehouse.sources.scratch import materialize

ROWS_PER_BLOCK = 1_000_000
SAMPLES_PER_BLOCK = 8
# The minimum gives smaller blocks for small tables; the maximum gives larger blocks for huge ones.
MIN_SAMPLES = 512
MAX_SAMPLES = 131_072


class WindowMeasure(ABC):
    """Base class for a window function over ``value`` that can be computed block by block."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def over(self, column: str, window: WindowSpec) -> Column:
        """Evaluate the measure over an ordered window of rows or block summaries."""

    @abstractmethod
    def summary(self, column: str, sort_key: Column) -> Column:
        """Return the aggregate that reduces a block to the single value other blocks need."""

    def combine(self, within_block: Column, cross_block: Column) -> Column:
        """Combine the result within a row's block with the value inherited from other blocks."""
        return F.coalesce(within_block, cross_block)


class LastBefore(WindowMeasure):
    """The last non-null value among the preceding rows."""

    def over(self, column: str, window: WindowSpec) -> Column:
        return F.expr(f"lag({column}) IGNORE NULLS").over(window)

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.max_by(column, F.when(F.isnotnull(column), sort_key))


class FirstAfter(WindowMeasure):
    """The first non-null value among the following rows."""

    def over(self, column: str, window: WindowSpec) -> Column:
        # ``first`` over a frame of the following rows would take quadratic time.
        return F.expr(f"lead({column}) IGNORE NULLS").over(window)

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.min_by(column, F.when(F.isnotnull(column), sort_key))


class MaxBefore(WindowMeasure):
    """The maximum value among the preceding rows."""

    def over(self, column: str, window: WindowSpec) -> Column:
        return F.max(column).over(preceding_rows_frame(window))

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.max(column)

    def combine(self, within_block: Column, cross_block: Column) -> Column:
        return F.greatest(within_block, cross_block)


class SumBefore(WindowMeasure):
    """The sum over the preceding rows, or 0 if there are none. Partial sums are cast to ``kind``."""

    def __init__(self, value: ColumnOrName, kind: str = "bigint"):
        super().__init__(value)
        self.kind = kind

    def over(self, column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(preceding_rows_frame(window)).cast(self.kind)

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.sum(column)

    def combine(self, within_block: Column, cross_block: Column) -> Column:
        return F.coalesce(within_block, F.lit(0)) + F.coalesce(cross_block, F.lit(0))


class PartitionSum(WindowMeasure):
    """The sum over all rows with the same key."""

    def over(self, column: str, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(unbounded_window)

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.sum(column)

    def combine(self, within_block: Column, cross_block: Column) -> Column:
        return F.coalesce(cross_block, within_block)


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def add_window_measures(
    df: DataFrame, key: str | None, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``key``, or over all rows if ``key`` is None.

    The ``order`` columns sort ascending, nulls first, and must uniquely identify a row within a key.
    """
    if key is None:
        return add_window_measures(
            df.withColumn("_all", F.lit(0)), "_all", order, **measures
        ).drop("_all")

    values_df = materialize(df).withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    sort_key = F.struct(*order)
    boundaries_df, max_boundaries = _compute_block_boundaries(values_df, key, sort_key)
    if max_boundaries:
        blocks_df = _add_block_numbers(
            lookup_join(values_df, F.broadcast(boundaries_df), [key]),
            sort_key,
            max_boundaries,
        )
        cross_block_df = _compute_cross_block_measures(
            blocks_df.filter(F.isnotnull("_cuts")), key, sort_key, measures
        )
        values_df = lookup_join(
            blocks_df.drop("_cuts"), F.broadcast(cross_block_df), [key, "_block"]
        )
        window = Window.partitionBy(key, "_block").orderBy(*order)
    else:
        values_df = values_df.withColumns(
            {f"_inherited_{name}": F.lit(None) for name in measures}
        )
        window = Window.partitionBy(key).orderBy(*order)

    measure_columns = [
        measure.combine(measure.over(name, window), F.col(f"_inherited_{name}")).alias(
            name
        )
        for name, measure in measures.items()
    ]
    return values_df.select(*df.columns, *measure_columns)


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    row_order: tuple[str, ColumnOrName],
    state_order: tuple[str, ColumnOrName],
) -> DataFrame:
    """Join each row to the latest state for its key at or before the row's timestamp.

    Each order is a timestamp and a numeric tiebreaker; among tied states, the highest is used.
    State columns are null when there is no match. To avoid a range join, both sides are unioned
    into one timeline, in which states sort before rows with the same timestamp.
    """

    def build_timeline_columns(
        order: tuple[str, ColumnOrName], is_row: bool
    ) -> list[ColumnOrName]:
        event_time, tiebreaker = map(as_column, order)
        return [
            key,
            event_time.alias("_time"),
            F.lit(is_row).alias("_is_row"),
            tiebreaker.alias("_tie"),
        ]

    state = F.struct(*(column for column in states_df.columns if column != key)).alias(
        "_state"
    )
    timeline_df = union_all(
        [
            states_df.select(
                *build_timeline_columns(state_order, is_row=False), state
            ).dropna(subset=[key, "_time"]),
            df.select(
                *build_timeline_columns(row_order, is_row=True),
                F.struct("*").alias("_row"),
            ),
        ]
    )
    windowed_df = add_window_measures(
        timeline_df, key, ["_time", "_is_row", "_tie"], found=LastBefore("_state")
    )
    return windowed_df.filter("_is_row").select("_row.*", "found.*")


def _compute_block_boundaries(
    df: DataFrame, key: str, sort_key: Column
) -> tuple[DataFrame, int]:
    """Return each hot key's sorted boundaries (``_cuts``) and the maximum boundary count per key.

    The sample size bounds what ``add_window_measures`` broadcasts: one boundary per
    ``SAMPLES_PER_BLOCK`` samples, and at most two block summaries per boundary. Boundaries are
    collected to the driver so that every pass uses the same ones, even after a task retry.
    """
    row_count = df.count()
    sample_size = min(
        max(row_count * SAMPLES_PER_BLOCK // ROWS_PER_BLOCK, MIN_SAMPLES), MAX_SAMPLES
    )
    sample_df = (
        df.select(key, sort_key.alias("position"))
        .sample(sample_size / max(row_count, sample_size), seed=0)
        .limit(2 * sample_size)
    )
    positions = F.sort_array(F.collect_list("position"))
    boundaries = F.filter(
        positions, lambda _, index: (index + 1) % SAMPLES_PER_BLOCK == 0
    )
    boundaries_df = (
        sample_df.groupBy(key)
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )
    arrow_table = boundaries_df.toArrow()
    max_boundaries = max(map(len, arrow_table["_cuts"]), default=0)
    return (
        df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
        max_boundaries,
    )


def _add_block_numbers(
    df: DataFrame, sort_key: Column, max_boundaries: int
) -> DataFrame:
    """Add ``_block``, the number of boundaries at or before each row, using binary search.

    Spark inlines all steps into one expression when it traces a join key. Each step references
    the previous one only twice, so that expression grows at most linearly in the boundary count.
    """
    block = F.col("_block")
    df = df.withColumn("_block", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        stride = 2**bit
        reaches_boundary = F.get("_cuts", block + (stride - 1)) <= sort_key
        df = df.withColumn(
            "_block", block + F.when(reaches_boundary, stride).otherwise(0)
        )
    return df


def _compute_cross_block_measures(
    blocks_df: DataFrame,
    key: str,
    sort_key: Column,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Return one row per block, with each measure evaluated over its key's block summaries."""
    summaries_df = blocks_df.groupBy(key, "_block").agg(
        *(
            measure.summary(name, sort_key).alias(name)
            for name, measure in measures.items()
        )
    )
    window = Window.partitionBy(key).orderBy("_block")
    cross_block_columns = [
        measure.over(name, window).alias(f"_inherited_{name}")
        for name, measure in measures.items()
    ]
    return summaries_df.select(key, "_block", *cross_block_columns)
