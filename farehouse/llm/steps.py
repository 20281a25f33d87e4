"""Materialize steps in the shared checkpoint directory so executor loss recomputes only one."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.scratch import new_scratch_path, short_lived_scratch

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, in scratch space by default, and read it back.

    Upstream shuffle files are often as large as the corpus, so they are cleaned up immediately
    instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        return store(build_df(), path)
