"""Data quality check types, and a runner that counts the violations of a whole suite at once."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.models.registry import Tables
from farehouse.operators.concurrency import map_concurrently
from farehouse.operators.joins import lookup_join, union_all
from farehouse.operators.membership import can_broadcast
from farehouse.operators.skew import HotKeys, salted_lookup
from farehouse.sources.scratch import materialize


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on a table's column."""

    table: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per violation. The check passes when the result is empty."""


class RowCheck(Check):
    """A check evaluated independently on each row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a condition that is true for failing rows. A null result counts as passing."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.is_broken())


class NotNull(RowCheck):
    """Check that the column has no nulls. Empty strings pass."""

    name = "not_null"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column is null or exactly matches one of ``values``."""

    name = "accepted_values"
    values: tuple[str, ...]

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class RowRule(RowCheck):
    """Check that no row matches the condition returned by ``broken_when``."""

    name: str
    broken_when: Callable[[], Column]

    def is_broken(self) -> Column:
        return self.broken_when()


@dataclass(frozen=True)
class QueryRule(Check):
    """Check that a query over any of the tables returns no rows."""

    name: str
    query: Callable[[Tables], DataFrame]

    def violations(self, tables: Tables) -> DataFrame:
        return self.query(tables)


class Unique(Check):
    """Check that non-null values are unique. Each duplicated value counts as one violation."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        non_null_df = tables[self.table].dropna(subset=self.column)
        return non_null_df.groupBy(self.column).count().filter(F.col("count") > 1)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: each non-null value exists in ``parent_key`` of ``parent``."""

    name = "relationships"
    parent: str
    parent_key: str

    def parent_ids(self, tables: Tables) -> DataFrame:
        """Return the distinct parent keys, renamed to the foreign key column."""
        return tables[self.parent].select(self.parent_key).distinct().toDF(self.column)

    def violations(self, tables: Tables) -> DataFrame:
        child_df = tables[self.table].dropna(subset=self.column)
        return lookup_join(child_df, self.parent_ids(tables), [self.column], "anti")


def run_checks(checks: Iterable[Check], tables: Tables) -> DataFrame:
    """Return one row per check with its violation count and whether it passed.

    Checks are batched: all row checks on a table share one scan, and the uniqueness and
    relationship checks on a key share one aggregation, with no join.
    """
    counts = []
    checks_by_table = defaultdict(list)
    checks_by_key = defaultdict(list)
    for check in checks:
        match check:
            case RowCheck():
                checks_by_table[check.table].append(check)
            case Unique():
                checks_by_key[check.table, check.column].append(check)
            case Relationship():
                checks_by_key[check.parent, check.parent_key].append(check)
            case _:
                counts.append(
                    _count_violations(check.violations(tables), {check: F.count("*")})
                )
    for table, row_checks in checks_by_table.items():
        aggregates = {check: F.count_if(check.is_broken()) for check in row_checks}
        counts.append(_count_violations(tables[table], aggregates))
    for (table, key), key_checks in checks_by_key.items():
        counts.append(
            _count_key_violations(tables[table].select(key), key_checks, tables)
        )

    label_parts = F.split("check", "/")
    return union_all(counts).select(
        label_parts[0].alias("table_name"),
        label_parts[1].alias("column_name"),
        label_parts[2].alias("check_name"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def find_broadcastable_missing_ids(
    df: DataFrame, relationships: Sequence[Relationship], parent_tables: Tables
) -> dict[str, DataFrame]:
    """Return the foreign key values in ``df`` that have no parent, keyed by column.

    Columns with too many missing ids to broadcast are omitted.
    """

    def find_missing_ids(check: Relationship) -> DataFrame | None:
        referenced_ids = df.select(check.column).dropna().distinct()
        ids = materialize(
            referenced_ids.join(check.parent_ids(parent_tables), check.column, "anti")
        )
        return ids if can_broadcast(ids.count()) else None

    missing_ids = map_concurrently(df.sparkSession, find_missing_ids, relationships)
    return {
        check.column: ids
        for check, ids in zip(relationships, missing_ids)
        if ids is not None
    }


def mark_orphans(
    df: DataFrame,
    relationships: Iterable[Relationship],
    parent_tables: Tables,
    hot: HotKeys,
    missing_ids: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a boolean ``orphan_<column>`` per relationship. The first column must be the row id.

    Columns present in ``missing_ids`` use a broadcast join, which avoids shuffling ``df``.
    """
    for check in relationships:
        flag_column = f"orphan_{check.column}"
        if missing_ids and check.column in missing_ids:
            orphan_ids = F.broadcast(
                missing_ids[check.column].withColumn(flag_column, F.lit(True))
            )
            df = lookup_join(df, orphan_ids, [check.column]).withColumn(
                flag_column, F.isnotnull(flag_column)
            )
        else:
            parent_ids = check.parent_ids(parent_tables).withColumn(
                flag_column, F.lit(False)
            )
            df = salted_lookup(df, parent_ids, check.column, hot, row_id=df.columns[0])
            df = df.withColumn(
                flag_column, F.coalesce(flag_column, F.isnotnull(check.column))
            )
    return df


def _count_key_violations(
    ids: DataFrame, checks: Sequence[Check], tables: Tables
) -> DataFrame:
    """Count duplicates and orphans from each id's occurrences in the parent and child tables."""
    occurrence_dfs = [ids.toDF("id").withColumn("defined", F.lit(True))]
    aggregates = {}
    for index, check in enumerate(checks):
        if isinstance(check, Unique):
            aggregates[check] = F.count_if(F.col("defined") > 1)
        else:
            reference_column = f"referred_{index}"
            references = tables[check.table].select(check.column).toDF("id")
            occurrence_dfs.append(references.withColumn(reference_column, F.lit(True)))
            orphan_count = F.when(F.col("defined") == 0, F.col(reference_column))
            aggregates[check] = F.zeroifnull(F.sum(orphan_count))
    combined_df = union_all(occurrence_dfs).filter(F.isnotnull("id"))
    counts = [
        F.count(column).alias(column)
        for column in combined_df.columns
        if column != "id"
    ]
    return _count_violations(combined_df.groupBy("id").agg(*counts), aggregates)


def _count_violations(df: DataFrame, aggregates: Mapping[Check, Column]) -> DataFrame:
    """Evaluate each check's aggregate in a single pass and return one row per check."""
    aliased_aggregates = [
        aggregate.alias(f"{check.table}/{check.column}/{check.name}")
        for check, aggregate in aggregates.items()
    ]
    return df.agg(*aliased_aggregates).unpivot([], None, "check", "violations")
