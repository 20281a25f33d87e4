"""Seed selection by winnowing, and seed extension to find matching word spans.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the k-gram with the minimum hash in each
sliding window as its anchor. The selection depends only on the words in the window, so identical
windows have the same anchor at the same offset. A seed is an anchor plus its flanks, which cover
every window that selected it. Extending a pair of seeds therefore finds all windows they share.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.tasks import Columns
from farehouse.llm.words import Words

# ``position`` is the index of the anchor's first word in its text; ``after`` starts at that word.
SEED_SCHEMA = "anchor BIGINT, position INT, before STRING, after STRING"
SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"

_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class Anchors:
    """Selected k-grams: their hashes, start indices and the word ranges their windows cover."""

    hashes: np.ndarray
    at: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Anchors":
        return Anchors(
            self.hashes[index], self.at[index], self.first[index], self.stop[index]
        )

    def seeds(self, words: Words) -> Columns:
        """Build the ``SEED_SCHEMA`` columns for these anchors."""
        return {
            "anchor": self.hashes,
            "position": self.at - words.offsets[words.text_of(self.at)],
            "before": words.join_runs(self.first, self.at),
            "after": words.join_runs(self.at, self.stop),
        }


def validate_lengths(gram_size: int, window_size: int) -> None:
    """Raise ``ValueError`` unless ``gram_size`` is between 1 and ``window_size``."""
    if not 1 <= gram_size <= window_size:
        raise ValueError(
            f"a gram of {gram_size} words does not fit a window of {window_size}"
        )


def winnow(words: Words, gram_size: int, window_size: int) -> Anchors:
    """Return the anchor k-grams of all sliding windows, in text order. Sizes are in words."""
    starts, _ = words.windows(window_size)
    n_grams = max(len(words) - gram_size + 1, 0)
    hashes = words.hash_runs(slice(0, n_grams), slice(gram_size, gram_size + n_grams))
    # Pack the position into the low bits so each minimum carries its index and ties break left.
    minima = (hashes & ~_POSITION_MASK) | np.arange(n_grams)
    width = 1
    target_width = window_size - gram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    argmins = minima[starts] & _POSITION_MASK
    first, last = (
        np.flatnonzero(np.diff(argmins, **{side: -1})) for side in ("prepend", "append")
    )
    return Anchors(
        hashes[argmins[first]],
        argmins[first],
        starts[first],
        starts[last] + window_size,
    )


def extend(pairs: DataFrame) -> DataFrame:
    """Add the ``left`` and ``right`` match lengths, in words, between each seed and ``other``.

    Compares the actual words, so anchor hash collisions cannot produce false matches.
    """
    return pairs.withColumns(
        {
            "left": _common_flank_length(
                F.col("before"), F.col("other.before"), backward=True
            ),
            "right": _common_flank_length(
                F.col("after"), F.col("other.after"), backward=False
            ),
        }
    )


def flank_length(flank: Column) -> Column:
    """Count the words in a flank."""
    n_spaces = F.octet_length(flank) - F.octet_length(F.replace(flank, F.lit(" ")))
    return F.when(flank == "", 0).otherwise(n_spaces + 1)


def match_span(position: Column) -> list[Column]:
    """Return the ``start`` and ``stop`` columns of an extended match anchored at ``position``."""
    return [
        (position - F.col("left")).alias("start"),
        (position + F.col("right")).alias("stop"),
    ]


def merge_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key into sorted ``spans`` and total ``n_covered``."""
    window_spec = Window.partitionBy(key_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
        )
        .withColumn("island", F.count_if("opens").over(window_spec))
        .groupBy(key_col, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(key_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
            F.sum(F.col("stop") - F.col("start")).alias("n_covered"),
        )
    )


def _common_flank_length(flank: Column, other: Column, backward: bool) -> Column:
    words = F.split(flank, " ")
    other_words = F.split(other, " ")
    if backward:
        words = F.reverse(words)
        other_words = F.reverse(other_words)
    first_mismatch = F.array_position(
        F.zip_with(words, other_words, F.equal_null), False
    )
    return (
        F.when(flank == other, flank_length(flank))
        .otherwise(first_mismatch - 1)
        .cast("int")
    )
