"""General-purpose helpers for column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def yes_no_flag(condition: Column) -> Column:
    """Return 'Y' where the condition is true, and 'N' where it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it is safe to negate or group by."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a named struct. Struct comparison is field by field and null-safe, with nulls first."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Return a generator for ``select`` that explodes each input row into one row per struct."""
    return F.inline(F.array(*structs))
