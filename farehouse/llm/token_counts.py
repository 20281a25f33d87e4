"""Exact token counts using a two-tier map-side lookup.

The first tier is a compact broadcast hash table holding the token counts of the corpus's most
frequent pre-tokens. Misses fall back to the second tier, a per-worker cache, and only cache misses
call the tokenizer. Neither texts nor pre-tokens are shuffled: to find the frequent pre-tokens,
each task emits a single fixed-size summary.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farehouse.llm.arrays import to_list_array, list_lengths, segment_sums
from farehouse.llm.groups import get_shuffle_partitions
from farehouse.llm.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    with_computed_columns,
)
from farehouse.llm.tokenizing import broadcast_tokenizer
from farehouse.llm.words import hash_strings

# The table uses 20 to 40 bytes per entry, so this limit caps the broadcast at 42 MB.
MAX_TABLE_ENTRIES = 1 << 20
MAX_ENTRY_BYTES = 64
# Summaries are merged by tree aggregation; each level reduces the task count by this factor.
MERGE_FAN_IN = 4

# Parallel arrays of strings (possibly with duplicates) and their occurrence counts.
_Counts = tuple[pa.Array, pa.Array]


class LengthTable:
    """An open-addressing hash table mapping 64-bit hashes to positive lengths."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        capacity = 1 << (2 * len(hashes)).bit_length()
        self._hashes = np.zeros(capacity, np.uint64)
        self._lengths = np.zeros(capacity, np.uint16)
        pending, probe = np.flatnonzero(lengths), 0
        while len(pending):
            slots = self._slots(hashes[pending], probe)
            is_free = self._lengths[slots] == 0
            self._hashes[slots[is_free]] = hashes[pending[is_free]]
            is_inserted = self._hashes[slots] == hashes[pending]
            self._lengths[slots[is_inserted]] = lengths[pending[is_inserted]]
            pending, probe = pending[~is_inserted], probe + 1

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length stored for each hash, or 0 if it is not in the table."""
        result = np.zeros(len(hashes), np.int64)
        pending, probe = np.arange(len(hashes)), 0
        while len(pending):
            slots = self._slots(hashes[pending], probe)
            lengths = self._lengths[slots]
            is_hit = self._hashes[slots] == hashes[pending]
            result[pending] = lengths * is_hit
            pending = pending[~is_hit & (lengths > 0)]
            probe = probe + 1
        return result

    def _slots(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        return (hashes.view(np.int64) + probe) & (len(self._hashes) - 1)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: LengthTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under a ``.model`` or ``.json`` tokenizer.

    BOS and EOS tokens are not counted, and texts are not truncated. Null or empty texts count as
    0. Each row is counted independently, including duplicates, and empty input gives empty output.
    An existing ``n_tokens`` column is replaced.

    ``table`` only affects performance. By default it is built with an extra pass over ``docs``; to
    skip that, pass the result of ``build_length_table`` for a similar corpus and the same tokenizer.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    table_bc = spark.sparkContext.broadcast(
        table or build_length_table(docs, tokenizer_path)
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        pre_tokens = tokenizer_bc.value.pre_tokens(texts)
        lengths = table_bc.value.look_up(pre_tokens.hashes())
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = list_lengths(
            tokenizer_bc.value.ids_of(pre_tokens.strings.take(misses))
        )
        return {"n_tokens": segment_sums(lengths, pre_tokens.offsets)}

    return with_computed_columns(docs, count_batch_tokens, "n_tokens BIGINT")


def build_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = 100_000
) -> LengthTable:
    """Build a token count lookup for the approximate top ``entries`` pre-tokens by frequency."""
    if not 0 < entries <= MAX_TABLE_ENTRIES:
        raise ValueError(f"a table to broadcast has 1 to {MAX_TABLE_ENTRIES} entries")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_pre_tokens(batch: pa.RecordBatch) -> _Counts:
        counts = (
            tokenizer_bc.value.pre_tokens(batch["text"])
            .strings.cast(pa.string())
            .value_counts()
        )
        is_short = pc.less_equal(
            pc.binary_length(counts.field("values")), MAX_ENTRY_BYTES
        )
        return tuple(counts.filter(is_short).flatten())

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield _summarize_frequent_strings(
            map(count_pre_tokens, slice_batches(batches)), entries
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        partial_counts = (
            (row["strings"].flatten(), row["counts"].flatten()) for row in rows
        )
        yield _summarize_frequent_strings(partial_counts, entries)

    schema = "strings ARRAY<STRING>, counts ARRAY<BIGINT>"
    summaries = map_partitions(docs.select("text"), summarize_partition, schema)
    num_partitions = max(get_shuffle_partitions(docs), 2)
    while num_partitions > 1:
        num_partitions = ceil(num_partitions / MERGE_FAN_IN)
        summaries = map_partitions(
            summaries.repartition(num_partitions), merge_summaries, schema
        )
    strings = summaries.toArrow()["strings"].combine_chunks().flatten()
    return LengthTable(
        hash_strings(strings), list_lengths(tokenizer_bc.value.ids_of(strings))
    )


def _summarize_frequent_strings(
    partial_counts: Iterable[_Counts], entries: int
) -> Columns:
    """Reduce a stream to one row of its top strings, buffering a small multiple of ``entries``."""
    buffered = [(pa.array([], pa.string()), pa.array([], pa.int64()))]
    for chunk in partial_counts:
        buffered.append(chunk)
        if sum(len(strings) for strings, _ in buffered) > 4 * entries:
            buffered = [_most_frequent(buffered, entries)]
    strings, counts = _most_frequent(buffered, entries)
    offsets = np.array([0, len(strings)])
    return {
        "strings": to_list_array(offsets, strings),
        "counts": to_list_array(offsets, counts),
    }


def _most_frequent(partial_counts: list[_Counts], entries: int) -> _Counts:
    strings, counts = map(pa.concat_arrays, zip(*partial_counts))
    encoded = strings.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    top_indices = np.argsort(-totals, kind="stable")[:entries]
    return encoded.dictionary.take(top_indices), pa.array(totals[top_indices])
