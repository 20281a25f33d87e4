"""Predict rider churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import CHURN_CUTOFF
from farehouse.functions.rides import is_completed
from farehouse.functions.times import to_date
from farehouse.ml.risk import RiskModel
from farehouse.ml.store import ModelStore
from farehouse.models.registry import Source, Tables
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Destination, open_warehouse

HORIZON_DAYS = 28


def habit_features() -> dict[str, Column]:
    """Return recency and frequency features, including inactivity relative to usual trip rate."""
    trips = F.col("prior_trips")
    idle_days = F.col("idle_days")
    tenure_days = F.col("known_days")
    return {
        "idle": idle_days,
        "pace": F.log(trips / (tenure_days + 7)),
        "recent_trips": F.log1p("recent_trips"),
        "missed_rides": F.log1p(idle_days * trips / (tenure_days - idle_days + 14)),
    }


CHURN_MODEL = RiskModel("churned", habit_features)


def aggregate_rider_activity(cut: date) -> Column:
    """Aggregate a rider's trips into activity before ``cut`` and the subsequent churn label."""
    days_ago = F.datediff(F.lit(cut), to_date("requested_at"))
    return F.struct(
        F.count_if(days_ago > 0).alias("prior_trips"),
        F.count_if(days_ago.between(1, HORIZON_DAYS)).alias("recent_trips"),
        F.min(F.when(days_ago > 0, days_ago)).alias("idle_days"),
        F.max(days_ago).alias("known_days"),
        (~F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0))).alias("churned"),
    )


def rider_churn_model(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    cut: date = CHURN_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict which riders will complete no trips in the four weeks starting at ``cut``.

    Every rider with a completed trip before the cutoff is scored. To avoid data leakage, the
    model is trained on features and labels computed for a cutoff four weeks earlier.
    """
    store = ModelStore(open_warehouse(spark, warehouse), "rider_churn")
    tables = Tables(spark, source)
    train_cutoff = cut - timedelta(days=HORIZON_DAYS)
    riders = materialize(
        tables["stg_trips"]
        .filter(is_completed() & F.isnotnull("requested_at"))
        .groupBy("rider_id")
        .agg(
            aggregate_rider_activity(train_cutoff).alias("at_rehearsal"),
            aggregate_rider_activity(cut).alias("at_cut"),
        )
        .join(tables["stg_riders"], "rider_id", "semi")
    )
    has_prior_trips = F.col("prior_trips") > 0
    if retrain:
        CHURN_MODEL.train(
            riders.select("at_rehearsal.*").filter(has_prior_trips), store
        )
    scored = CHURN_MODEL.score(
        riders.select("rider_id", "at_cut.*").filter(has_prior_trips), store
    )
    return scored.select(
        "rider_id", "prior_trips", "churned", F.col("risk").alias("churn_probability")
    )
