"""Test that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from farehouse import plain_sql
from farehouse.quality.profile import (
    approx_noisy_drivers,
    approx_raw_column_profile,
    find_noisy_drivers,
)
from farehouse.reports.estimates import approx_active_riders, approx_trip_percentiles
from farehouse.sources.raw import RAW_TABLES
from tests.support.compare import rows, run_sql

COMPLETED_TRIPS_CTE = f"WITH trips AS (FROM ({plain_sql.build_query('int_trips')}) WHERE status = 'completed')"


@pytest.fixture(params=["messy", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_riders(spark, folder):
    exact = run_sql(
        folder,
        f"""{COMPLETED_TRIPS_CTE},
        rides AS (SELECT city_id, rider_id, requested_at::DATE AS day FROM trips
                  WHERE city_id IS NOT NULL AND rider_id IS NOT NULL AND day IS NOT NULL)
        SELECT d.city_id, d.day, count(*) FILTER (r.day = d.day),
               count(DISTINCT rider_id) FILTER (r.day = d.day),
               count(DISTINCT rider_id) FILTER (r.day > d.day - 7), count(DISTINCT rider_id)
        FROM (SELECT DISTINCT city_id, day FROM rides) d
        JOIN rides r ON r.city_id = d.city_id AND r.day BETWEEN d.day - 27 AND d.day
        GROUP BY 1, 2""",
    )
    expected = [(*row[:3], *map(about, row[3:])) for row in rows(exact)]
    assert rows(approx_active_riders(spark, folder)) == expected


def test_trip_percentiles(spark, folder):
    exact = run_sql(
        folder,
        f"""{COMPLETED_TRIPS_CTE}
        SELECT city_id, measure, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT city_id, date_sub('second', requested_at, pickup_at) AS wait_seconds,
                              trip_duration_minutes, actual_fare FROM trips)
              ON COLUMNS(* EXCLUDE (city_id)) INTO NAME measure VALUE value)
        GROUP BY ALL""",
    )
    estimates = rows(approx_trip_percentiles(spark, folder))
    for estimate, (city_id, measure, values) in zip(
        estimates, rows(exact), strict=True
    ):
        assert estimate[:3] == (city_id, measure, len(values))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            assert value in values
            assert bisect_left(values, value) / len(values) <= quantile + 0.005
            assert bisect_right(values, value) / len(values) >= quantile - 0.005


def test_column_profile(spark, folder):
    exact_query = " UNION ALL ".join(
        f"SELECT '{table.name}', '{column}', count(*), count(*) - count({column}),"
        f" count(DISTINCT {column}) FROM {table.name}"
        for table in RAW_TABLES
        for column in table.columns
    )
    expected = [(*row[:4], about(row[4])) for row in rows(run_sql(folder, exact_query))]
    assert rows(approx_raw_column_profile(spark, folder)) == expected


def test_noisy_drivers(spark, folder):
    exact = run_sql(
        folder,
        """SELECT date_trunc('month', synced_at)::DATE AS month, driver_id, count(*),
                  (sum(count(*)) OVER (PARTITION BY month))::BIGINT
           FROM driver_status_events_raw WHERE driver_id IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {row[:2]: row[2:] for row in rows(approx_noisy_drivers(spark, folder))}
    assert estimates
    for month, driver_id, event_count, monthly_total in rows(exact):
        estimate = estimates.pop((month, driver_id), None)
        if estimate or event_count >= 0.01 * monthly_total:
            assert event_count >= 0.005 * monthly_total
            assert estimate == (
                monthly_total,
                pytest.approx(event_count, abs=0.005 * monthly_total),
            )
    assert not estimates


def test_noisy_drivers_when_cardinality_exceeds_sketch_capacity(spark):
    driver_id_expr = """CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2
                  WHEN id % 3 = 0 THEN -3 ELSE id END"""
    events_df = spark.range(0, 600_000, 1, 6).selectExpr(
        f"{driver_id_expr} AS driver_id",
        "TIMESTAMP_NTZ '2026-03-02 00:00:00' AS synced_at",
    )
    exact = dict(rows(events_df.filter("driver_id < 0").groupBy("driver_id").count()))
    assert rows(
        find_noisy_drivers(events_df, 0.0075), "driver_id", "estimated_rows"
    ) == [
        (driver_id, pytest.approx(exact[driver_id], abs=600)) for driver_id in (-3, -1)
    ]


def test_low_share_threshold_returns_all_matches_or_raises(spark):
    events_df = spark.range(0, 160_000, 1, 4).selectExpr(
        "id % 8000 AS driver_id", "TIMESTAMP_NTZ '2026-03-02 00:00:00' AS synced_at"
    )
    assert find_noisy_drivers(events_df, 0.0001).count() == 8000
    with pytest.raises(ValueError, match="shares from"):
        find_noisy_drivers(events_df, 0.00001)
