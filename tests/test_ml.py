"""Evaluate ML models on holdout data and check for target leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from farehouse import plain_sql
from farehouse.fraud.anomalies import trip_anomaly_scores
from farehouse.jobs import JOBS
from farehouse.ml.payment_failures import build_attempt_features
from farehouse.models.registry import Tables
from farehouse.sources.table import MissingTableError
from tests.support.compare import assert_tables_equal, rows, run_sql
from tests.support.tables import at, payment, rider, trip, write_source

STAGING_CTES = "WITH " + ", ".join(
    f"{name} AS ({plain_sql.build_query(name)})"
    for name in ("stg_trips", "stg_payments", "stg_riders")
)
# Expected output of each model, excluding the last column (the prediction).
SCORED_ROWS_QUERIES = {
    "expected_fare_model": """
        SELECT trip_id, actual_fare FROM stg_trips
        WHERE status = 'completed' AND actual_fare > 0 AND estimated_fare > 0
          AND dropoff_at > pickup_at AND requested_at >= '2026-04-30'""",
    "trip_cancellation_model": """
        SELECT trip_id, status <> 'completed' FROM stg_trips
        WHERE status IN ('completed', 'cancelled', 'no_show') AND requested_at >= '2026-04-30'""",
    "payment_failure_model": """
        SELECT payment_id, payment_status = 'failed' FROM stg_payments
        WHERE payment_status IN ('success', 'failed') AND created_at >= '2026-04-30'""",
    "rider_churn_model": """
        SELECT rider_id, count(*) FILTER (requested_at < '2026-04-22') AS prior, count(*) = prior
        FROM stg_trips SEMI JOIN stg_riders USING (rider_id)
        WHERE status = 'completed' AND requested_at < '2026-05-20' GROUP BY 1 HAVING prior > 0""",
    "rider_segments": """
        SELECT rider_id, count(*), sum(actual_fare), DATE '2026-05-20' - max(requested_at)::DATE
        FROM stg_trips SEMI JOIN stg_riders USING (rider_id)
        WHERE status = 'completed' AND actual_fare > 0 AND requested_at IS NOT NULL GROUP BY 1""",
    "city_demand_forecast": """
        SELECT *, (SELECT count(*) FROM stg_trips t
                   WHERE t.city_id = days.city_id AND requested_at::DATE = day)
        FROM (SELECT DISTINCT city_id, DATE '2026-05-06' + unnest(range(14))::INT AS day
              FROM stg_trips WHERE city_id IS NOT NULL AND requested_at < '2026-05-06') days""",
}
UPPER_BOUNDS = {
    "expected_fare_model": np.inf,
    "city_demand_forecast": np.inf,
    "rider_segments": 4,
}
STORED_MODELS = [name for name in SCORED_ROWS_QUERIES if name.endswith("_model")]


def get_validated_predictions(spark, folder, name) -> pd.DataFrame:
    """Return a model's output, asserting the expected rows and finite, in-range predictions."""
    result = JOBS[name](spark, folder).toArrow()
    expected = run_sql(folder, STAGING_CTES + SCORED_ROWS_QUERIES[name])
    assert rows(result, *result.column_names[:-1]) == rows(expected)
    predictions = np.array(result.columns[-1].to_pylist(), float)
    assert np.isfinite(predictions).all()
    assert ((predictions >= 0) & (predictions <= UPPER_BOUNDS.get(name, 1))).all()
    return result.to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(params=["small", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", SCORED_ROWS_QUERIES)
def test_scores_all_eligible_rows_in_messy_data(spark, messy, name):
    assert len(get_validated_predictions(spark, messy, name))


def test_fare_model_outperforms_quoted_fares(spark, folder):
    query = (
        f"{STAGING_CTES} SELECT trip_id, estimated_fare::DOUBLE AS quote FROM stg_trips"
    )
    quotes = run_sql(folder, query)
    trips = get_validated_predictions(spark, folder, "expected_fare_model").merge(
        quotes.to_pandas()
    )
    errors = (
        trips[["expected_fare", "quote"]]
        .sub(trips.actual_fare.astype(float), axis=0)
        .abs()
    )
    assert errors.expected_fare.median() <= 0.85 * errors.quote.median()


@pytest.mark.parametrize("name", ["trip_cancellation_model", "payment_failure_model"])
def test_risk_scores_meet_auc_and_calibration_thresholds(spark, folder, name):
    _, labels, scores = (
        column for _, column in get_validated_predictions(spark, folder, name).items()
    )
    assert compute_roc_auc(labels, scores) >= (0.66 if len(scores) >= 10_000 else 0.58)
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_churn_model_meets_auc_threshold(spark, folder):
    riders = get_validated_predictions(spark, folder, "rider_churn_model")
    assert compute_roc_auc(riders.churned, riders.churn_probability) >= 0.78


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, folder):
    riders = get_validated_predictions(spark, folder, "rider_segments")
    features = np.log(riders[["trips", "spend"]].astype(float)).assign(
        recency=riders.recency_days
    )
    features = (features - features.mean()) / features.std(ddof=0)
    segments = features.groupby(riders.segment)
    inertia = ((features - segments.transform("mean")) ** 2).sum(axis=1).sum()
    assert list(segments.spend.mean().sort_values(ascending=False).index) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert inertia <= 0.30 * features.size


def test_forecast_error_is_bounded_relative_to_mean_baseline(spark, folder):
    baseline = run_sql(
        folder,
        f"""{STAGING_CTES} SELECT city_id, count(*) / 28 AS flat FROM stg_trips
        WHERE requested_at >= '2026-04-08' AND requested_at < '2026-05-06' GROUP BY 1""",
    )
    forecast = (
        get_validated_predictions(spark, folder, "city_demand_forecast")
        .merge(baseline.to_pandas(), "left")
        .fillna(0)
    )
    errors = (
        forecast[["forecast_requests", "flat"]]
        .sub(forecast.actual_requests, axis=0)
        .abs()
        .sum()
    )
    max_error_ratio = 0.85 if forecast.actual_requests.sum() >= 8000 else 1.2
    assert errors.forecast_requests <= max_error_ratio * errors.flat


def test_forecast_uses_full_history(job):
    forecast_df = job(
        "city_demand_forecast", trips_raw=[trip(1, requested_at=at(weeks=-20))]
    )
    assert all(requests > 0 for (requests,) in rows(forecast_df, "forecast_requests"))


@pytest.mark.parametrize("name", STORED_MODELS)
def test_saved_model_reproduces_predictions(spark, messy, warehouse, name):
    with pytest.raises(MissingTableError):
        JOBS[name](spark, messy, warehouse, retrain=False)
    expected_df = JOBS[name](spark, messy, warehouse)
    assert_tables_equal(JOBS[name](spark, messy, warehouse, retrain=False), expected_df)


@pytest.mark.parametrize(
    "name, cut, column, swaps",
    [
        ("expected_fare_model", date(2026, 4, 30), "actual_fare", {10: 20, 20: 33.33}),
        (
            "trip_cancellation_model",
            date(2026, 4, 30),
            "status",
            {"completed": "no_show"},
        ),
        ("rider_churn_model", date(2026, 4, 22), "status", {"completed": "no_show"}),
        ("city_demand_forecast", date(2026, 5, 6), "city_id", {1: 2, 3: 77}),
    ],
)
def test_labels_after_cutoff_do_not_leak_into_predictions(
    spark, messy, messy_rows, tmp_path, name, cut, column, swaps
):
    def perturb_label(row):
        is_holdout = (row["requested_at"] or datetime.min).date() >= cut
        return (
            row | {column: swaps.get(row[column], row[column])} if is_holdout else row
        )

    perturbed_trips = list(map(perturb_label, messy_rows["trips_raw"]))
    perturbed_folder = write_source(
        tmp_path, messy_rows | {"trips_raw": perturbed_trips}
    )
    before, after = (
        rows(JOBS[name](spark, path)) for path in (messy, perturbed_folder)
    )
    assert [row[:-1] for row in before] != [row[:-1] for row in after]
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], rel=1e-6
    )


def test_payment_features_use_only_strictly_earlier_attempts(spark, source):
    failed = {"payment_status": "failed"}
    folder = source(
        payments_raw=[
            payment(1, 1, created_at=at(minutes=14), **failed),
            payment(2, 1, created_at=at(minutes=14), **failed),
            payment(3, 1, created_at=at(minutes=15), **failed),
            payment(4, None, created_at=at(hours=-3), **failed),
            payment(5, None, created_at=at(hours=3)),
        ]
    )
    tables = Tables(spark, folder)
    features_df = build_attempt_features(tables["stg_payments"], tables["stg_trips"])
    assert rows(
        features_df.selectExpr("payment_id", "earlier_failures", "provider_trouble > 0")
    ) == [
        (1, 0, None),
        (2, 0, None),
        (3, 2, True),
        (4, 0, None),
        (5, 0, None),
    ]


@pytest.mark.parametrize(
    "fares, segments", [([20, 20, 20], [0, 0, 0]), ([5, 90, 5], [1, 0, 1])]
)
def test_riders_with_identical_features_share_a_segment(spark, source, fares, segments):
    folder = source(
        riders_raw=[rider(rider_id) for rider_id in range(3)],
        trips_raw=[
            trip(n, rider_id=n, actual_fare=fare) for n, fare in enumerate(fares)
        ],
    )
    result_df = JOBS["rider_segments"](spark, folder)
    assert rows(result_df, "rider_id", "segment") == list(enumerate(segments))


def test_detects_injected_anomalies_without_fraud_flag(spark, source):
    normal_ids = range(10, 210)
    null_columns = ["city_id", "status", "actual_fare", "pickup_at", "surge_multiplier"]
    folder = source(
        trips_raw=[
            *(
                trip(n, actual_fare=17 + n % 6, dropoff_at=at(minutes=20 + n % 11))
                for n in normal_ids
            ),
            trip(1, actual_fare=95),
            trip(2, dropoff_at=at(minutes=5, seconds=20)),
            trip(3),
            trip(4, **dict.fromkeys(null_columns)),
        ],
        payments_raw=[
            *(payment(n, n, amount=17 + n % 6) for n in normal_ids),
            payment(1, 1, amount=95),
            payment(2, 2),
            payment(3, 3, amount=2),
        ],
    )
    scores_df = trip_anomaly_scores(spark, folder)
    assert scores_df.where("anomaly_score >= 0").count() == 204
    assert rows(
        scores_df.where("is_anomaly"), "trip_id", "strongest_signal", "has_fraud_flag"
    ) == [
        (1, "fare_vs_quote", False),
        (2, "duration_vs_quote", False),
        (3, "collected_vs_fare", False),
    ]
