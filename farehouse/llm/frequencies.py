"""Approximate corpus-wide document frequencies over distinct texts, without shuffling the texts.

Each feature has a HyperLogLog sketch (Flajolet, Fusy, Gandouet and Meunier, 2007) of the hashes of
the texts containing it. Sketches merge by element-wise maximum, so the result is independent of
duplicates, row order and partitioning. A text maps to the same register for all its features, so
adding it is a single vectorized update.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.groups import get_shuffle_partitions
from farehouse.llm.tasks import Columns, map_partitions, slice_batches

# Gives a standard error of about 9%. Each task uses one byte per register per feature.
NUM_REGISTERS = 128
_RANK_BITS = 56
_BIAS_CORRECTION = 0.7213 / (1 + 1.079 / NUM_REGISTERS)

_SKETCH_SCHEMA = "register INT, ranks BINARY"


def estimate_document_frequencies(
    docs: DataFrame, extract_features: Callable[[str], np.ndarray], num_features: int
) -> tuple[np.ndarray, float]:
    """Estimate the distinct text count for each feature index below ``num_features``, and overall.

    Null texts are ignored. Unseen features get exactly 0, as do all features for empty input.
    """

    def create_empty_sketch() -> np.ndarray:
        return np.zeros((NUM_REGISTERS, num_features + 1), np.uint8)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = create_empty_sketch()
        for batch in slice_batches(batches):
            for text, text_hash in zip(*batch.to_pydict().values()):
                ranks = table[(text_hash >> _RANK_BITS) % NUM_REGISTERS]
                rank = _RANK_BITS + 1 - (text_hash % (1 << _RANK_BITS)).bit_length()
                # Append a sentinel feature to every text to track the total distinct count.
                features = np.append(extract_features(text), num_features)
                ranks[features] = np.maximum(ranks[features], rank)
        yield _sketch_to_rows(table)

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = create_empty_sketch()
        for batch in batches:
            for register, ranks in zip(batch["register"].to_pylist(), batch["ranks"]):
                table[register] = np.maximum(
                    table[register], np.frombuffer(ranks.as_py(), "u1")
                )
        return table

    texts = docs.filter(F.isnotnull("text")).select(
        "text", F.xxhash64("text").alias("hash")
    )
    sketches = map_partitions(texts, sketch_partition, _SKETCH_SCHEMA)
    num_partitions = get_shuffle_partitions(docs)
    # Merge each register in two stages: first with enough salts to keep all tasks busy, then fully.
    for num_salts in (ceil(num_partitions / NUM_REGISTERS), 1):
        salted = sketches.withColumn("lot", F.spark_partition_id() % num_salts)
        salted = salted.repartition(num_partitions, "register", "lot")
        sketches = map_partitions(
            salted,
            lambda batches: [_sketch_to_rows(merge_sketches(batches))],
            _SKETCH_SCHEMA,
        )
    estimates = _estimate_cardinalities(merge_sketches(sketches.toArrow().to_batches()))
    return np.minimum(estimates[:-1], estimates[-1]), float(estimates[-1])


def _sketch_to_rows(table: np.ndarray) -> Columns:
    used_registers = np.flatnonzero(table[:, -1])
    return {
        "register": used_registers,
        "ranks": [table[register].tobytes() for register in used_registers],
    }


def _estimate_cardinalities(table: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each column, using linear counting for small cardinalities."""
    raw_estimate = (
        _BIAS_CORRECTION * NUM_REGISTERS**2 / sum(0.5**ranks for ranks in table)
    )
    num_empty = np.count_nonzero(table == 0, axis=0)
    linear_estimate = NUM_REGISTERS * np.log(NUM_REGISTERS / np.maximum(num_empty, 1))
    return np.where(
        (raw_estimate <= 2.5 * NUM_REGISTERS) & (num_empty > 0),
        linear_estimate,
        raw_estimate,
    )
