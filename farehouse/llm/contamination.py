"""Benchmark decontamination: find passages from benchmark items in training documents.

Items and documents are fingerprinted with the same winnowing scheme and joined on fingerprint,
then each match is extended word by word. A bit filter of item fingerprints prunes nearly all of
the corpus before the join. The filter size is capped, so a very large benchmark raises its false
positive rate but does not affect the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.groups import (
    split_by_digest_filter,
    salted_join,
    text_digest,
    join_text_results,
)
from farehouse.llm.seeds import (
    SEED_SCHEMA,
    SPANS_TYPE,
    Anchors,
    validate_lengths,
    extend,
    merge_spans,
    match_span,
    winnow,
)
from farehouse.llm.steps import store, materialize_result
from farehouse.llm.tasks import Columns, map_partitions, temp_column_name, slice_batches
from farehouse.llm.words import UNPUNCTUATED, Words

FILTER_BITS_PER_FINGERPRINT = 4096
MAX_FILTER_BYTES = 32 << 20

_SEED_SCHEMA = f"window INT, {SEED_SCHEMA}"


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Flag every sequence of ``window`` words in ``docs`` that also occurs in a benchmark item.

    ``items`` must have ``item_id`` and ``text`` columns. Items shorter than ``window`` must match
    in full, and items with no words never match. Matching ignores ASCII case and punctuation. Adds
    ``n_words``, ``n_hit``, ``hits`` (maximal word spans, zero-based and half-open), ``item_ids``
    (distinct and sorted) and ``contaminated``.

    Duplicate rows get the same result, and a passage shared by several items reports all their IDs.
    Items with a null ID still match but are omitted from ``item_ids``. Null or empty texts have no
    words, and long texts are never truncated. Empty ``items`` produces no hits, and empty ``docs``
    produces no rows. The added columns overwrite existing columns of the same name; all others are
    preserved. ``gram`` only affects performance.
    """
    return join_text_results(docs, _materialize_hits(docs, items, window, gram))


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input columns.

    Hits are rare, so only candidate rows are shuffled rather than the whole corpus.
    """
    results = _materialize_hits(docs, items, window, gram)
    contaminated_col = temp_column_name()
    candidates, clean_docs = split_by_digest_filter(
        docs, results.filter("contaminated")
    )
    flags = results.select(
        "digest", "copies", F.col("contaminated").alias(contaminated_col)
    )
    return clean_docs.union(
        join_text_results(candidates, flags)
        .filter(~F.col(contaminated_col))
        .drop(contaminated_col)
    )


def _materialize_hits(
    docs: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    validate_lengths(gram, window)
    texts = docs.select(text_digest().alias("digest"), "text")
    return materialize_result(
        docs.sparkSession, lambda: _find_hits_by_text(texts, items, window, gram)
    )


def _find_hits_by_text(
    docs: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    item_seeds = store(_build_item_seeds(items, window, gram))
    num_fingerprints, lengths = item_seeds.select(
        F.count("*"), F.collect_set("window")
    ).first()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_seeds, num_fingerprints)
    )
    scanned = store(_scan(docs, broadcast_filter, lengths, window, gram))
    broadcast_filter.destroy()

    doc_seeds = store(scanned.filter(F.isnotnull("anchor")).drop("n_words").distinct())
    item_structs = item_seeds.select(
        "anchor", F.struct(*item_seeds.columns).alias("other")
    )
    pairs = salted_join(
        doc_seeds, item_structs, doc_seeds.groupBy("anchor").count(), spread_by="digest"
    )
    matches = store(
        extend(pairs.filter(F.col("window") == F.col("other.window")))
        .filter(F.col("left") + F.col("right") >= F.col("window"))
        .select("digest", "other.item_id", *match_span(F.col("position")))
    )

    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return (
        scanned.filter(F.isnull("anchor"))
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("n_words").alias("n_words"))
        .join(merge_spans(matches, "digest"), "digest", "left")
        .join(matches.groupBy("digest").agg(item_ids), "digest", "left")
        .select(
            "digest",
            "copies",
            "n_words",
            F.coalesce("n_covered", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("hits"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.isnotnull("spans").alias("contaminated"),
        )
    )


def _select_anchors(words: Words, length: int, window: int, gram: int) -> Anchors:
    """Select anchors for ``length``-word sequences, hashing those below ``window`` in full."""
    return winnow(words, gram if length == window else length, length)


def _seed_columns(words: Words, anchors: Anchors, length: int) -> Columns:
    return {"window": np.full(len(anchors.at), length), **anchors.seeds(words)}


def _build_item_seeds(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Build the seeds for all items, with each seed's minimum match length in ``window``."""

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], UNPUNCTUATED)
            lengths = np.minimum(words.counts, window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                anchors = _select_anchors(words, length, window, gram)
                anchors = anchors[lengths[words.text_of(anchors.at)] == length]
                item_ids = batch["item_id"].take(words.text_of(anchors.at))
                yield {"item_id": item_ids, **_seed_columns(words, anchors, length)}

    schema = (
        f"item_id {items.schema['item_id'].dataType.simpleString()}, {_SEED_SCHEMA}"
    )
    return map_partitions(
        items.select("item_id", "text").distinct(), generate_seeds, schema
    )


def _build_bit_filter(seeds: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit words with bit ``anchor % num_bits`` set for every seed."""
    num_bits = min(
        1 << (FILTER_BITS_PER_FINGERPRINT * num_fingerprints + 63).bit_length(),
        8 * MAX_FILTER_BYTES,
    )
    nonzero_words = (
        seeds.select(F.pmod("anchor", F.lit(num_bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _scan(
    docs: DataFrame,
    broadcast_filter: Broadcast,
    lengths: Sequence[int],
    window: int,
    gram: int,
) -> DataFrame:
    """Emit one ``n_words`` row per document and one row per candidate seed in a single pass."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bitmap = broadcast_filter.value
        for batch in slice_batches(batches):
            words = Words(batch["text"], UNPUNCTUATED)
            yield {"digest": batch["digest"], "n_words": words.counts}
            for length in lengths:
                anchors = _select_anchors(words, length, window, gram)
                bit_indices = anchors.hashes & (64 * len(bitmap) - 1)
                anchors = anchors[
                    (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
                ]
                digests = batch["digest"].take(words.text_of(anchors.at))
                yield {"digest": digests, **_seed_columns(words, anchors, length)}

    return map_partitions(
        docs, scan_partition, f"digest BINARY, n_words BIGINT, {_SEED_SCHEMA}"
    )
