"""Per-text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa

from farehouse.llm.arrays import (
    coverage_mask,
    duplicated,
    hash_bytes,
    mix64,
    segment_sums,
)
from farehouse.llm.words import VERBATIM, WHITE_SPACE, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_letterless_words",
)

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NON_LETTERS = bytes(set(range(128)) - set(_CAPITALS + _CAPITALS.lower() + WHITE_SPACE))
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text, treating non-ASCII characters as lowercase letters.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one in the same text.
    Repeated words are those in a ``REPEAT_WINDOW``-word window that occurs at least twice in the
    text.
    """
    words = Words(texts, VERBATIM)

    def find_bytes(byte_values: bytes) -> np.ndarray:
        mask = words.data.translate(bytes(value in byte_values for value in range(256)))
        return np.flatnonzero(np.frombuffer(mask, bool))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, words.byte_offsets))

    word_bytes = words.stops - words.starts
    non_letters = find_bytes(_NON_LETTERS)
    word_indices = np.searchsorted(words.stops, non_letters, "right")
    has_no_letters = np.bincount(word_indices, minlength=len(words)) == word_bytes
    line_ends, duplicate_line_ends = _find_line_ends(words, find_bytes(b"\n"))
    n_continuation_bytes = count_per_text(find_bytes(_UTF8_CONTINUATIONS))
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(word_bytes, words.offsets) - n_continuation_bytes,
        "n_symbols": count_per_text(find_bytes(SYMBOLS)),
        "n_dup_lines": count_per_text(duplicate_line_ends),
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.offsets),
        "n_lines": count_per_text(line_ends),
        "n_capitals": count_per_text(find_bytes(_CAPITALS)),
        "n_non_letters": count_per_text(non_letters),
        "n_letterless_words": segment_sums(has_no_letters, words.offsets),
    }


def _find_line_ends(words: Words, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offsets of non-blank lines, and of those already seen in the same text."""
    starts = np.append(0, stops + 1)[:-1]
    has_word = np.diff(np.searchsorted(words.starts, stops), prepend=0) > 0
    starts, stops = starts[has_word], stops[has_word]
    text_ids = np.searchsorted(words.byte_offsets, starts, "right").view(np.uint64)
    return (
        stops,
        stops[
            duplicated(hash_bytes(words.data, starts, stops) ^ mix64(text_ids), False)
        ],
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts, window_counts = words.windows(REPEAT_WINDOW)
    keys = words.hash_runs(starts, starts + REPEAT_WINDOW)
    keys += np.repeat(np.arange(len(window_counts)), window_counts)
    repeat_starts = starts[duplicated(keys, first_too=True)]
    return coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
