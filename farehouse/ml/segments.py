"""Rider segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.business_dates import LAST_SYNC_AT
from farehouse.functions.money import sum_amounts
from farehouse.functions.rides import is_completed
from farehouse.functions.times import to_date
from farehouse.models.registry import Source, Tables
from farehouse.operators.concurrency import map_concurrently
from farehouse.sources.scratch import materialize

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
RANDOM_SEEDS = (1, 2, 3)


def build_rfm_features(riders: DataFrame, trips: DataFrame, as_of: date) -> DataFrame:
    """Compute trip count, spend and recency from each known rider's paid, completed trips."""
    return (
        trips.filter(
            is_completed() & (F.col("actual_fare") > 0) & F.isnotnull("requested_at")
        )
        .groupBy("rider_id")
        .agg(
            F.count("*").alias("trips"),
            sum_amounts("actual_fare").alias("spend"),
            F.datediff(F.lit(as_of), to_date(F.max("requested_at"))).alias(
                "recency_days"
            ),
        )
        .join(riders, "rider_id", "semi")
    )


def assign_segments(rfm_df: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardized RFM features."""
    features = [F.log("spend"), F.log("trips"), F.col("recency_days")]
    stats = rfm_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    vectors = rfm_df.withColumn("features", array_to_vector(F.array(*scaled)))
    models = map_concurrently(
        rfm_df.sparkSession,
        lambda seed: KMeans(k=segments, seed=seed, tol=0.01).fit(vectors),
        RANDOM_SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(
        *rfm_df.columns, _segment_number(best_model).alias("segment")
    )


def rider_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    as_of: date = LAST_SYNC_AT.date(),
) -> DataFrame:
    """Cluster riders into segments by recency, frequency and spend.

    Segments are numbered by descending spend, so segment 0 always has the highest spend. Riders
    without a paid trip are excluded.
    """
    tables = Tables(spark, source)
    return assign_segments(
        materialize(
            build_rfm_features(tables["stg_riders"], tables["stg_trips"], as_of)
        ),
        segments,
    )


def _segment_number(model: KMeansModel) -> Column:
    """Return the predicted cluster's rank by its centroid's first feature (spend), descending."""
    centers = [tuple(center) for center in model.clusterCenters()]
    ranks = [sorted(centers, reverse=True).index(center) for center in centers]
    return F.get(F.lit(ranks), F.col("prediction"))
