"""Substring deduplication: find all long repeated passages using seed-and-extend.

1. Exact duplicate texts are collapsed, and anchors are selected from each text by winnowing.
2. Only anchors that occur more than once become seeds, which include their surrounding context.
3. An anchor's seeds are joined to one representative seed and extended in both directions, so the
   number of extensions is linear, not quadratic, in the number of occurrences of a passage.
4. Windows that differ from the representative's can only match each other, and are compared by hash.
5. The matches in each text are merged into maximal repeats.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import to_list_array, list_lengths
from farehouse.llm.groups import (
    aggregate_distinct_texts,
    find_duplicate_keys,
    salted_join,
    text_digest,
    join_text_results,
)
from farehouse.llm.seeds import (
    SEED_SCHEMA,
    SPANS_TYPE,
    validate_lengths,
    extend,
    flank_length,
    merge_spans,
    match_span,
    winnow,
)
from farehouse.llm.steps import store, materialize_result
from farehouse.llm.tasks import Columns, map_slices, with_computed_columns
from farehouse.llm.words import VERBATIM, Words
from farehouse.operators.dedup import get_first_per_key


def find_repeats(docs: DataFrame, min_words: int = 35, gram: int = 12) -> DataFrame:
    """Mark the words in every window of ``min_words`` words that occurs elsewhere in the corpus.

    Adds ``n_words``, ``n_repeated`` and ``repeats``, the maximal spans of repeated words as
    zero-based, half-open ranges. Words are compared verbatim, ignoring the whitespace between them.
    Repeats within a document count too. Every occurrence is marked, so no tie-breaking is needed.

    Each row is a separate document regardless of its other columns, so duplicate rows count as
    repeats of each other. Null or empty texts have no words, texts shorter than ``min_words`` have
    no repeats, and long texts are never truncated. Empty input returns an empty DataFrame. ``gram``
    only affects performance. Output columns overwrite those of the same name, and all others pass
    through.
    """
    validate_lengths(gram, min_words)
    texts = docs.select(text_digest().alias("digest"), "text")
    repeats_df = materialize_result(
        docs.sparkSession, lambda: _find_repeats_by_text(texts, min_words, gram)
    )
    return join_text_results(docs, repeats_df)


def remove_repeats(docs: DataFrame, min_words: int = 35, gram: int = 12) -> DataFrame:
    """Run ``find_repeats`` and remove the repeats from ``text``. Counts and spans refer to the input.

    Each repeat is removed with its trailing whitespace, or its leading whitespace if it ends the
    text. All other bytes are preserved. Null texts stay null, and fully repeated texts become empty.
    """
    repeats_df = find_repeats(docs, min_words, gram)
    return with_computed_columns(
        repeats_df, _remove_spans, "text STRING", "text", "repeats"
    )


def _find_repeats_by_text(docs: DataFrame, window: int, gram: int) -> DataFrame:
    texts = store(_winnow_texts(docs, window, gram))
    seeds = store(_find_shared_seeds(docs, texts, window, gram))
    matches = store(_extend_against_first_seeds(seeds))
    long_matches = matches.filter(F.col("left") + F.col("right") >= window)
    seed_spans = long_matches.select("text_no", *match_span(F.col("position")))
    representative_spans = long_matches.select(
        "other.text_no", *match_span(F.col("other.position"))
    ).distinct()
    spans = seed_spans.union(representative_spans).union(
        _find_remaining_repeats(matches, window)
    )

    is_duplicate = (F.col("copies") > 1) & (F.col("n_words") >= window)
    full_span = F.array(F.struct(F.lit(0), "n_words")).cast(SPANS_TYPE)
    return texts.join(merge_spans(spans, "text_no"), "text_no", "left").select(
        "digest",
        "copies",
        "n_words",
        F.coalesce(F.when(is_duplicate, F.col("n_words")), "n_covered", F.lit(0)).alias(
            "n_repeated"
        ),
        F.coalesce(
            F.when(is_duplicate, full_span), "spans", F.array().cast(SPANS_TYPE)
        ).alias("repeats"),
    )


def _winnow_texts(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per distinct text with ``n_words`` and its anchor hashes in ``anchors``."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], VERBATIM)
        anchors = winnow(words, gram, window)
        anchor_hashes = to_list_array(
            np.searchsorted(anchors.at, words.offsets), anchors.hashes
        )
        return {
            "digest": batch["digest"],
            "n_words": words.counts,
            "anchors": anchor_hashes,
        }

    winnowed = map_slices(
        docs, extract_anchors, "digest BINARY, n_words BIGINT, anchors ARRAY<BIGINT>"
    )
    return aggregate_distinct_texts(
        winnowed, *(F.first(name).alias(name) for name in ("n_words", "anchors"))
    )


def _find_shared_seeds(
    docs: DataFrame, texts: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the seeds, with their ``text_no``, for anchors that occur more than once."""

    def flatten_anchors(anchors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return anchors.flatten().to_numpy(), list_lengths(anchors)

    def extract_seeds(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], VERBATIM)
        anchors = winnow(words, gram, window)
        anchors = anchors[np.isin(anchors.hashes, batch["shared"].flatten().to_numpy())]
        return {
            "text_no": batch["text_no"].take(words.text_of(anchors.at)),
            **anchors.seeds(words),
        }

    n_anchors = texts.select(F.sum(F.size("anchors"))).first()[0] or 0
    shared_anchors = (
        find_duplicate_keys(texts, "anchors", flatten_anchors, n_anchors)
        .groupBy("text_no")
        .agg(F.collect_set("key").alias("shared"))
        .join(texts.select("text_no", "digest"), "text_no")
    )
    candidate_docs = get_first_per_key(docs, ["digest"], ["digest"]).join(
        store(shared_anchors), "digest"
    )
    return map_slices(
        candidate_docs.drop("digest"), extract_seeds, f"text_no BIGINT, {SEED_SCHEMA}"
    )


def _extend_against_first_seeds(seeds: DataFrame) -> DataFrame:
    """Use each anchor's first seed as its representative and extend the other seeds against it.

    A seed keeps its context in ``flanks`` only if it contains words that still need comparing.
    """
    representatives = store(
        seeds.groupBy("anchor").agg(
            F.count("*").alias("seeds"),
            F.min(F.struct("text_no", "position", "before", "after")).alias("other"),
        )
    )
    location = F.struct("text_no", "position")
    other_location = F.struct("other.text_no", "other.position")
    pairs = salted_join(
        seeds,
        representatives,
        representatives.select("anchor", "seeds"),
        spread_by="text_no",
    )
    extended = extend(pairs.filter(location != other_location)).withColumns(
        {
            "n_before": flank_length(F.col("before")),
            "n_after": flank_length(F.col("after")),
        }
    )
    has_mismatch = (F.col("left") < F.col("n_before")) | (
        F.col("right") < F.col("n_after")
    )
    context = F.ltrim(F.concat_ws(" ", "before", "after"))
    return extended.select(
        *("text_no", "position", "left", "right", "n_before", "n_after"),
        other_location.alias("other"),
        F.when(has_mismatch & (F.col("seeds") > 2), context).alias("flanks"),
    )


def _find_remaining_repeats(matches: DataFrame, window: int) -> DataFrame:
    """Find repeated windows that do not match their anchor's representative seed."""
    # A window is identified by its lead: the number of its words that precede the anchor.
    lead = F.col("lead")
    start = F.col("position") - lead
    words = F.slice("words", F.col("n_before") - lead + 1, window)
    unmatched_windows = store(
        matches.filter(F.isnotnull("flanks"))
        .withColumn("words", F.split("flanks", " "))
        .withColumn(
            "lead", F.explode(F.sequence(window - F.col("n_after"), "n_before"))
        )
        .filter(~lead.between(window - F.col("right"), F.col("left")))
        .select("text_no", start.alias("start"), F.array_join(words, " ").alias("text"))
        .select("text_no", "start", F.substring(text_digest(), 1, 16).alias("digest"))
    )
    duplicate_digests = store(
        unmatched_windows.groupBy("digest").count().filter(F.col("count") > 1)
    )
    repeats_df = salted_join(
        unmatched_windows,
        duplicate_digests.select("digest"),
        duplicate_digests,
        spread_by="text_no",
    )
    return repeats_df.select(
        "text_no", "start", (F.col("start") + window).alias("stop")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    affected_indices = np.flatnonzero(list_lengths(spans))
    words = Words(texts.take(affected_indices), VERBATIM)
    cleaned_texts = []
    for i, text_spans in enumerate(spans.take(affected_indices).to_pylist()):
        begin = words.byte_offsets[i]
        end = words.byte_offsets[i + 1] - 1
        word_starts = np.append(
            words.starts[words.offsets[i] : words.offsets[i + 1]], end
        )
        bounds = [
            begin,
            *(word_starts[pos] for span in text_spans for pos in span.values()),
            end,
        ]
        cleaned = b"".join(
            words.data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        cleaned_texts.append(cleaned.rstrip() if bounds[-2] == end else cleaned)
    take_indices = np.arange(len(texts))
    take_indices[affected_indices] = len(texts) + np.arange(len(affected_indices))
    text_arrays = [
        texts.cast(pa.string()),
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
    ]
    return {"text": pa.concat_arrays(text_arrays).take(take_indices)}
