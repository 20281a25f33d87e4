"""Exact decimal arithmetic for fares and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.columns import ColumnOrName, as_column

# Precision 28 rather than 38 leaves headroom for differences and sums to keep a scale of 9.
AMOUNT_TYPE = "DECIMAL(28,9)"
TOTAL_TYPE = "DECIMAL(38,9)"
# Spark reduces the scale by one when adding two totals. Precision 36 allows two exact additions.
SUMMAND_TYPE = "DECIMAL(36,9)"


def zero_if_null(amount: ColumnOrName) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null amounts, optionally filtered by ``where``; 0 if there are none."""
    return zero_if_null(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def mean(amount: ColumnOrName) -> Column:
    """Average the non-null amounts to nine decimal places; null if there are none.

    ``avg`` returns a scale of 13, so casting its result would round twice.
    """
    return mean_from_total(sum_amounts(amount), F.count(amount))


def mean_from_total(total: Column, count: ColumnOrName) -> Column:
    """Compute a mean from a total and a count, with the same rounding as ``mean``."""
    return F.try_divide(total, count).cast(AMOUNT_TYPE)


def subtract_totals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract ``right`` from ``left``, preserving all nine decimal places."""
    return (
        as_column(left).cast(SUMMAND_TYPE) - as_column(right).cast(SUMMAND_TYPE)
    ).cast(TOTAL_TYPE)
