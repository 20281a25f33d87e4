"""Forecast ride demand per city."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import FORECAST_START
from farehouse.functions.columns import int_div
from farehouse.functions.times import to_date
from farehouse.models.registry import Source, Tables
from farehouse.sources.scratch import materialize

# Weekly exponential decay factors, applied over the full history. A city's demand level changes
# quickly, so its weights decay fast; weekday seasonality is stable, so its weights decay slowly.
LEVEL_DECAY = 0.55
PATTERN_DECAY = 0.95
# Prior strength, in requests, for smoothing a city's weekday seasonality toward the global one.
PATTERN_PRIOR_REQUESTS = 5000


def estimate_weekly_levels(history: DataFrame) -> DataFrame:
    """Return each city's exponentially weighted average of weekly requests.

    Weights are normalized over the city's own history, so new cities are not underestimated.
    """
    weeks_ago = F.col("weeks_ago")
    weight = F.pow(LEVEL_DECAY, weeks_ago)
    total_weight = (1 - F.pow(LEVEL_DECAY, F.max(weeks_ago) + 1)) / (1 - LEVEL_DECAY)
    level = F.sum(F.col("requests") * weight) / total_weight
    return history.groupBy("city_id").agg(level.alias("weekly_level"))


def estimate_weekday_seasonality(history: DataFrame) -> DataFrame:
    """Estimate seven ``weekday_shares`` per city, shrinking small cities toward global shares."""
    weighted = F.col("requests") * F.pow(PATTERN_DECAY, "weeks_ago")
    counts = [
        F.zeroifnull(F.sum(F.when(F.col("weekday") == day, weighted)))
        for day in range(7)
    ]
    # Add-one smoothing keeps the global shares defined when there is no history.
    global_counts = [requests + 1 for requests in history.agg(*counts).first()]
    priors = [
        PATTERN_PRIOR_REQUESTS * requests / sum(global_counts)
        for requests in global_counts
    ]
    total = F.zeroifnull(F.sum(weighted)) + PATTERN_PRIOR_REQUESTS
    shares = [(count + prior) / total for count, prior in zip(counts, priors)]
    return history.groupBy("city_id").agg(F.array(*shares).alias("weekday_shares"))


def forecast_demand(trips: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each city's daily requests from ``start`` as weekly level times weekday share."""
    day = F.col("day")
    daily = materialize(
        trips.filter(F.isnotnull("city_id") & F.isnotnull("requested_at"))
        .groupBy(
            "city_id", F.datediff(to_date("requested_at"), F.lit(start)).alias("day")
        )
        .agg(F.count("*").alias("requests"))
    )
    weekday = F.pmod(day, 7)
    history = daily.filter(day < 0).withColumns(
        {"weeks_ago": int_div(-day - 1, 7), "weekday": weekday}
    )
    forecast = F.col("weekly_level") * F.get("weekday_shares", weekday)
    return (
        estimate_weekly_levels(history)
        .join(estimate_weekday_seasonality(history), "city_id")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .join(daily, ["city_id", "day"], "left")
        .select(
            "city_id",
            F.date_add(F.lit(start), day).alias("forecast_date"),
            F.zeroifnull("requests").alias("actual_requests"),
            forecast.alias("forecast_requests"),
        )
    )


def city_demand_forecast(
    spark: SparkSession, source: Source, start: date = FORECAST_START, days: int = 14
) -> DataFrame:
    """Forecast each city's daily ride requests for driver supply planning.

    The forecast uses only requests before ``start``. Actual request counts are included for
    comparison, and are 0 for future dates.
    """
    return forecast_demand(Tables(spark, source)["stg_trips"], start, days)
