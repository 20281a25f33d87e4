"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language to cover different scripts, registers and text lengths. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if it is
farther from that centroid than nearly all of the language's training texts.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import sizes_to_offsets, list_lengths
from farehouse.llm.frequencies import estimate_document_frequencies
from farehouse.llm.groups import get_shuffle_partitions
from farehouse.llm.steps import store
from farehouse.llm.tasks import SLICE_SIZE, Columns, with_computed_columns
from farehouse.operators.dedup import get_top_n_per_key
from farehouse.sources.scratch import short_lived_scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
K_MEANS_STEPS = 8
# Each centroid takes 128 KB, so this caps the model broadcast at 128 MB.
MAX_CENTROIDS = 1024
# Clamping distances to this minimum limits the histogram to 2,049 bins per language.
MIN_RADIUS = 2.0**-16
BINS_PER_DOUBLING = 128

_SPACE = ord(" ")
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature ``idf`` weights and ``centroids``, with a language and radius for each column."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    radii: Sequence[float]

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and a rejection flag."""
        features, weights = _term_frequencies(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        weights *= self.idf[features]
        similarities = (
            weights @ self.centroids.take(features, axis=0) / np.linalg.norm(weights)
        )
        nearest = similarities.argmax()
        score = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], score, 1 - score > self.radii[nearest]


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 2000,
    centroids: int = 4,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit up to ``centroids`` centroids per ``lang`` value from the ``text`` column.

    Each language's centroids are fitted on at most ``max_examples`` distinct texts, sampled by
    hash. Document frequencies and rejection radii use all texts; a radius is the ``coverage``
    quantile of its language's distances. The model is independent of duplicates, row order and
    partitioning. Rows with a null language or no letters are ignored; if no rows remain, the model
    has no languages.
    """
    if not 0 <= coverage <= 1:
        raise ValueError(f"a share to cover must lie in [0, 1], not at {coverage}")
    valid_docs = labelled_docs.select(F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    with short_lived_scratch(labelled_docs.sparkSession):
        examples = store(
            _sample_example_vectors(
                hashed_docs, max_examples, MAX_CENTROIDS // centroids
            )
        )
        idf = _inverse_document_frequencies(valid_docs)
        clusters = store(_cluster_examples(examples, idf, centroids))
        centroid_table = clusters.select("lang", F.posexplode("centroids")).toArrow()
        centroid_table = centroid_table.sort_by(
            [("lang", "ascending"), ("pos", "ascending")]
        )
        matrix = (
            centroid_table["col"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        languages = centroid_table["lang"].to_pylist()
        uncalibrated_model = LanguageModel(
            idf, matrix.T.copy(), languages, [1.0] * len(languages)
        )
        radii = _compute_radii(
            identify_language(hashed_docs, uncalibrated_model), clusters, coverage
        )
    return replace(
        uncalibrated_model, radii=[radii[language] for language in languages]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` in [0, 1], and a ``rejected`` flag.

    Only ``text`` is used, and it is never truncated. Rejected texts keep their nearest language,
    but are likely in another language, mixed or too short to classify. Ties are broken by language
    name in ascending order. If the text is null or has no letters, or the model has no languages,
    the row is rejected as "und" with score 0. Duplicate rows get the same result, and empty input
    produces no rows. The added columns overwrite existing columns of the same name; all others are
    preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> Columns:
        predictions = map(broadcast_model.value.classify, texts.to_pylist())
        return dict(zip(("lang_pred", "score", "rejected"), zip(*predictions)))

    return with_computed_columns(
        docs, classify, "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters)
    return np.fromiter(codes, np.uint32)


def _term_frequencies(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram feature indices and the square roots of their counts.

    Unlike log scaling, square root scaling keeps the vector's direction independent of text length.
    """
    codes = _build_letter_table().take(
        np.frombuffer(f"  {text or ''} ".encode("utf-32-le"), np.uint32)
    )
    is_letter = codes != _SPACE
    codes = np.append(codes[:1], codes[1:][is_letter[1:] | is_letter[:-1]])
    counts = np.zeros(NUM_FEATURES, np.int64)
    for start in range(0, len(codes) - 1, SLICE_SIZE):
        chunk = codes[start : start + SLICE_SIZE + MAX_NGRAM_LENGTH - 1]
        hashes = np.uint32(1)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + chunk[shift:]) * _HASH_MULTIPLIER
            np.add.at(counts, hashes[:SLICE_SIZE] >> (32 - FEATURE_BITS), 1)
            hashes = hashes[:-1]
    features = np.flatnonzero(counts > 0)
    return features.astype(np.int32), np.sqrt(counts[features], dtype=np.float32)


def _sample_example_vectors(
    hashed_docs: DataFrame, max_examples: int, max_languages: int
) -> DataFrame:
    """Sample the lowest-hash texts per language and compute their ``features`` and ``weights``."""
    language_counts = store(
        hashed_docs.select("lang", "draw").distinct().groupBy("lang").count()
    )
    if language_counts.count() > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer centroids each"
        )
    # Pre-filter map-side, with a safety margin, to avoid shuffling a whole language to one task.
    oversample_size = max_examples + 5 * max_examples**0.5 + 20
    is_candidate = F.col("draw") * F.col("count") <= oversample_size
    candidates = hashed_docs.join(F.broadcast(language_counts), "lang").where(
        is_candidate
    )
    sampled = get_top_n_per_key(candidates.distinct(), ["lang"], ["draw"], max_examples)

    def vectorize(texts: pa.Array) -> Columns:
        return dict(
            zip(
                ("features", "weights"), zip(*map(_term_frequencies, texts.to_pylist()))
            )
        )

    repartitioned = sampled.repartition(get_shuffle_partitions(hashed_docs), "draw")
    with_vectors = with_computed_columns(
        repartitioned, vectorize, "features ARRAY<INT>, weights ARRAY<FLOAT>"
    )
    return with_vectors.where(F.size("features") > 0).drop("text", "count")


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    doc_freqs, num_texts = estimate_document_frequencies(
        docs, lambda text: _term_frequencies(text)[0], NUM_FEATURES
    )
    return (1 + np.log((1 + num_texts) / (1 + doc_freqs))).astype(np.float32)


def _cluster_examples(
    examples: DataFrame, idf: np.ndarray, centroids: int
) -> DataFrame:
    """Return each language's ``centroids`` with the ``draw`` and ``distance`` of its examples."""

    def cluster_language(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        fitted_centroids, distances = _spherical_k_means(group, idf, centroids)
        array_columns = {
            "centroids": [fitted_centroids],
            "draw": [group["draw"].to_numpy()],
            "distance": [distances],
        }
        return pa.table({"lang": group["lang"][:1], **array_columns})

    array_schema = (
        "centroids ARRAY<ARRAY<FLOAT>>, draw ARRAY<DOUBLE>, distance ARRAY<DOUBLE>"
    )
    return examples.groupBy("lang").applyInArrow(
        cluster_language, f"lang STRING, {array_schema}"
    )


def _compute_radii(
    predictions: DataFrame, clusters: DataFrame, coverage: float
) -> dict[str, float]:
    """Compute each language's distance quantile over its examples and correctly classified texts.

    Sampled examples use their leave-one-out distance, which exceeds their in-sample distance.
    The quantile is rounded up to a histogram bin edge.
    """
    correct_predictions = predictions.where(F.col("lang_pred") == F.col("lang"))
    leave_one_out = clusters.select("lang", F.inline(F.arrays_zip("draw", "distance")))
    distance = F.greatest(F.max("distance"), F.lit(MIN_RADIUS))
    histogram = (
        correct_predictions.select(
            "lang", "draw", (1 - F.col("score")).alias("distance")
        )
        .union(leave_one_out)
        .groupBy("lang", "draw")
        .agg(F.ceil(BINS_PER_DOUBLING * F.log2(distance)).alias("bin"))
        .groupBy("lang", "bin")
        .count()
        .toArrow()
        .to_pandas()
    )
    radii = {}
    for language, bins in histogram.groupby("lang"):
        edge = np.quantile(
            bins["bin"], coverage, method="inverted_cdf", weights=bins["count"]
        )
        radii[language] = float(2 ** (edge / BINS_PER_DOUBLING))
    return radii


def _spherical_k_means(
    examples: pa.Table, idf: np.ndarray, num_clusters: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the centroids for one language and each example's leave-one-out distance.

    The examples are sorted by hash, so round-robin assignment acts as random initialization.
    """
    feature_lists = examples["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    sizes = list_lengths(feature_lists)
    starts = sizes_to_offsets(sizes)[:-1]
    weights = examples["weights"].combine_chunks().flatten().to_numpy() * idf[features]
    weights /= np.repeat(np.sqrt(np.add.reduceat(weights**2, starts)), sizes)

    nearest = np.arange(len(sizes)) % num_clusters
    for _ in range(K_MEANS_STEPS):
        clusters, assignments = np.unique(nearest, return_inverse=True)
        flat_indices = np.repeat(assignments, sizes) * NUM_FEATURES + features
        sums = np.bincount(flat_indices, weights, len(clusters) * NUM_FEATURES).reshape(
            -1, NUM_FEATURES
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        dots = np.array(
            [
                np.add.reduceat(cluster_sum[features] * weights, starts)
                for cluster_sum in sums
            ]
        )
        nearest = (dots / norms).argmax(axis=0)
    # Exclude each example from its own cluster's sum to avoid underestimating the radius.
    is_member = np.arange(len(clusters))[:, None] == assignments
    similarities = (dots - is_member) / np.sqrt(
        np.maximum(norms**2 - is_member * (2 * dots - 1), 0.5)
    )
    return list((sums / norms).astype(np.float32)), 1 - similarities.max(axis=0)
