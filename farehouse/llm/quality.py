"""Quality filtering with two hard rules followed by an isolation forest over text statistics.

Instead of using a threshold per statistic, the forest learns the distribution of good documents,
and a single path length threshold is calibrated on the labeled rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.isolation import IsolationForest
from farehouse.llm.steps import store
from farehouse.llm.tasks import Columns, map_partitions, with_computed_columns
from farehouse.llm.text_statistics import COUNT_COLUMNS, count_statistics
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import short_lived_scratch

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Isolation forest features, as (numerator, denominator) pairs of count columns.
RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
# With these values a tree has at most 4,096 nodes of 40 bytes, capping the broadcast at 33 MB.
NUM_TREES = 200
SAMPLES_PER_TREE = 256

_COUNTS_SCHEMA = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the minimum mean path length required to keep a document."""

    forest: IsolationForest
    min_path_length: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, seed: int = 0
) -> QualityModel:
    """Fit a forest on at most ``max_examples`` good documents and calibrate it on all labels.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad). The threshold minimizes
    misclassifications among labeled documents that pass the hard rules; ties go to the lowest
    threshold. Duplicate labels count once, and null or conflicting labels are ignored. If either
    class has no examples, the model rejects nothing.
    """
    valid_labels = (
        labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            (F.min("quality") == 1).alias("is_good"),
            (F.max("quality") == 0).alias("is_bad"),
        )
        .filter(F.col("is_good") | F.col("is_bad"))
    )
    stats_df = with_computed_columns(
        docs.select("doc_id", "text"), count_statistics, _COUNTS_SCHEMA
    )
    passing_df = (
        _with_base_failed(stats_df)
        .filter(~F.col("base_failed"))
        .select("doc_id", *COUNT_COLUMNS)
    )
    with short_lived_scratch(docs.sparkSession):
        labeled_df = store(lookup_join(passing_df, valid_labels, ["doc_id"], "inner"))
        positive_df = labeled_df.filter("is_good").orderBy(
            F.xxhash64(F.lit(seed), "doc_id", *COUNT_COLUMNS)
        )
        features = _build_features(positive_df.limit(max_examples).toArrow())
        forest = IsolationForest.grow(features, NUM_TREES, SAMPLES_PER_TREE, seed)
        return QualityModel(
            forest, _calibrate_threshold(labeled_df, forest) if len(features) else 0.0
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for each full text, plus ``base_failed``, ``path_length`` and ``kept``.

    A text fails the hard rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` percent of them are in repeated windows. Other texts are kept if their
    path length is at least the model's threshold. Null or empty texts have all-zero counts and fail.
    Scores depend only on the text, so duplicate rows get the same result. Empty input returns an
    empty DataFrame. Output columns overwrite those of the same name, and all others pass through.
    """
    forest_bc = docs.sparkSession.sparkContext.broadcast(model.forest)

    def score_texts(texts: pa.Array) -> Columns:
        counts = count_statistics(texts)
        return {
            **counts,
            "path_length": forest_bc.value.path_lengths(_build_features(counts)),
        }

    scored_df = with_computed_columns(
        docs, score_texts, f"{_COUNTS_SCHEMA}, path_length DOUBLE"
    )
    is_inlier = F.col("path_length") >= model.min_path_length
    return _with_base_failed(scored_df).withColumn(
        "kept", ~F.col("base_failed") & is_inlier
    )


def _with_base_failed(stats_df: DataFrame) -> DataFrame:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _build_features(counts: Mapping) -> np.ndarray:
    """Build per-document features in [0, 1]. The square root spreads out the many ratios near 0."""
    ratios = [
        np.divide(counts[num], np.maximum(counts[denom], 1))
        for num, denom in RATIO_FEATURES
    ]
    return np.sqrt(np.column_stack(ratios))


def _calibrate_threshold(labeled_df: DataFrame, forest: IsolationForest) -> float:
    """Find the minimum-error threshold from a path length histogram (at most a few thousand bins)."""
    forest_bc = labeled_df.sparkSession.sparkContext.broadcast(forest)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "is_good": batch["is_good"],
            "length": forest_bc.value.path_lengths(_build_features(batch)),
        }

    histogram = (
        map_partitions(
            labeled_df,
            lambda batches: map(score_batch, batches),
            "is_good BOOLEAN, length DOUBLE",
        )
        .groupBy(F.round("length", 2).alias("length"))
        .agg(F.sum(F.when(F.col("is_good"), 1).otherwise(-1)).alias("cost"))
        .toArrow()
        .sort_by("length")
    )
    lengths = histogram["length"].to_numpy()
    rejected_bins = np.append(0, np.cumsum(histogram["cost"]))[:-1].argmin()
    return (
        float(lengths[rejected_bins - 1 : rejected_bins + 1].mean())
        if rejected_bins
        else 0.0
    )
