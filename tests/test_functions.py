from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farehouse.functions.columns import all_of, any_of, yes_no_flag, is_true
from farehouse.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    subtract_totals,
    mean,
    sum_amounts,
)
from farehouse.functions.times import (
    HOUR,
    QUARTER_HOUR,
    TimeGrid,
    format_timestamp,
    floor_to_period,
    minutes_between,
    seconds_between,
    timestamp,
)
from tests.support.tables import NOON, at

# This hour does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 44, 59, 999999)


@pytest.fixture
def value(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    "seconds, minutes", [(59.999, 0), (60, 1), (-59, 0), (-110, -1), (86400, 1440)]
)
def test_minutes_between_truncates_toward_zero(value, seconds, minutes):
    assert (
        value(minutes_between(timestamp(NOON), timestamp(at(seconds=seconds))))
        == minutes
    )


def test_timestamp_functions_ignore_daylight_saving(value):
    ts = timestamp(DST_GAP_TIMESTAMP)
    assert value(format_timestamp(ts)) == "2026-03-08 02:44:59"
    assert value(floor_to_period(ts, QUARTER_HOUR)) == datetime(2026, 3, 8, 2, 30)
    assert value(seconds_between(timestamp(DST_GAP_TIMESTAMP.date()), ts)) == 9899


def test_pre_epoch_timestamps_are_floored(value):
    assert (
        value(format_timestamp(timestamp("1969-12-31 23:59:58.75")))
        == "1969-12-31 23:59:58"
    )


@pytest.mark.parametrize(
    "seconds, tick", [(-9000, 0), (0, 0), (1e-6, 1), (3600, 1), (3600.000001, 2)]
)
def test_timestamp_maps_to_first_tick_at_or_after_it(value, seconds, tick):
    hourly_grid = TimeGrid(NOON, at(hours=5), HOUR)
    assert value(hourly_grid.first_to_see(timestamp(at(seconds=seconds)))) == tick


def test_time_grid_includes_both_bounds_and_rejects_reversed_range():
    assert [TimeGrid(NOON, at(hours=hours), HOUR).count for hours in (0, 1.5, 2)] == [
        1,
        2,
        3,
    ]
    with pytest.raises(ValueError, match="before the start"):
        TimeGrid(NOON, at(hours=-1), HOUR)


def test_mean_avoids_double_rounding(spark):
    # 0.00001 / 20001 is 0.00000000049997..., which becomes 0.000000001 if first rounded to scale 13.
    amount = F.expr("IF(id = 0, 0.00001, 0)").cast(AMOUNT_TYPE)
    assert spark.range(20001).select(mean(amount)).first()[0] == 0
    assert spark.range(20000).select(mean(-amount)).first()[0] == Decimal("-1e-9")


def test_null_amounts_have_zero_sum_and_null_mean(value):
    null_amount = F.lit(None).cast(AMOUNT_TYPE)
    assert (value(sum_amounts(null_amount)), value(mean(null_amount))) == (0, None)


def test_subtract_totals_preserves_nine_decimal_places(value):
    one, epsilon = (F.lit(amount).cast(TOTAL_TYPE) for amount in ("1", "0.000000001"))
    assert value(subtract_totals(one, epsilon)) == Decimal("0.999999999")


def test_boolean_helpers_handle_null_conditions_and_empty_lists(value):
    null_condition = F.lit(None).cast("boolean")
    assert (value(yes_no_flag(null_condition)), value(is_true(null_condition))) == (
        "N",
        False,
    )
    assert (value(any_of([])), value(all_of([]))) == (False, True)
