"""Key lookups that use file skipping to avoid scanning a table's full history.

Ids mostly increase over time. When files are clustered by id range, a lookup for a recent batch
can skip nearly all of them by pushing a range filter down to Parquet's min/max statistics.
"""

from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from farehouse.functions.columns import any_of
from farehouse.functions.times import seconds_between, timestamp
from farehouse.operators.membership import semi_join

MAX_RANGES = 16


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by ``columns`` so that each output file covers one range."""
    return (
        df.repartitionByRange(*columns).sortWithinPartitions(*columns)
        if columns
        else df
    )


class KeySet:
    """A reusable set of single-column or composite keys for filtering tables."""

    def __init__(self, keys_df: DataFrame):
        self.rows = keys_df

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key on all key columns, using null-safe equality."""
        return semi_join(
            df.filter(self._is_nearby),
            self.rows,
            sum(band.size for band in self._bands),
        )

    def nearby(
        self, column: str | None = None, upper_margin: Column | None = None
    ) -> Column:
        """Build a range filter covering the first key column, extended up by ``upper_margin``."""
        value = F.col(column or self.rows.columns[0])
        ranges = [
            (low, high if upper_margin is None else high + upper_margin)
            for low, high in self._ranges
        ]
        return any_of(value.between(low, high) for low, high in ranges) | value.isNull()

    @cached_property
    def _is_nearby(self) -> Column:
        return self.nearby()

    @cached_property
    def _bands(self) -> list[Row]:
        """Key histogram: bounds and counts for bands that widen with distance from the median.

        There are at most a few hundred bands. An isolated outlier gets its own band, as does null.
        """
        field = self.rows.schema[0]
        key, numeric_key = F.col(field.name), F.lit(0.0)
        if isinstance(field.dataType, NumericType):
            numeric_key = key.cast("double")
        elif isinstance(field.dataType, TimestampNTZType):
            numeric_key = seconds_between(timestamp("1970-01-01"), key).cast("double")
        numeric_key = F.when(key.isNotNull() & ~F.isnan(numeric_key), numeric_key)
        keys_df = self.rows.select(key.alias("key"), numeric_key.alias("place"))
        median = keys_df.select(F.percentile_approx("place", 0.5, 100)).scalar()
        # Collect the bounds as strings to avoid time zone conversion.
        bounds = F.min("key").cast("string"), F.max("key").cast("string")
        return (
            keys_df.withColumn("band", F.floor(4 * F.asinh(F.col("place") - median)))
            .groupBy("band")
            .agg(F.min("place"), F.max("place"), *bounds, F.count("*"))
            .toDF("band", "start", "end", "low", "high", "size")
            .collect()
        )

    @cached_property
    def _ranges(self) -> list[tuple[Column, Column]]:
        """The bands merged into at most ``MAX_RANGES`` ranges, split at the widest gaps."""
        bands = sorted(band for band in self._bands if band.band is not None)
        indices_by_gap = sorted(
            range(1, len(bands)), key=lambda i: bands[i - 1].end - bands[i].start
        )
        split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(bands)})
        ranges = [
            (bands[start].low, bands[stop - 1].high)
            for start, stop in pairwise(split_points)
        ]
        data_type = self.rows.schema[0].dataType.simpleString()
        return [
            (F.lit(low).cast(data_type), F.lit(high).cast(data_type))
            for low, high in ranges
        ]


class _AllKeys(KeySet):
    def select_from(self, df: DataFrame) -> DataFrame:
        return df


# Sentinel key set that selects every row.
ALL_KEYS = _AllKeys(None)
