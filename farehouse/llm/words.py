"""Split a batch of texts into words and hash word n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class WordRule:
    """Word splitting options: the ASCII separators and whether to lowercase A-Z."""

    separators: bytes
    lower_case: bool = False


VERBATIM = WordRule(WHITE_SPACE)
CASELESS = WordRule(WHITE_SPACE, lower_case=True)
UNPUNCTUATED = WordRule(NOT_ALPHANUMERIC, lower_case=True)


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets.

    ``terminator`` is appended to each text, and nulls are treated as empty strings.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    data, offsets = concat_texts(strings)
    return hash_bytes(data, offsets[:-1], offsets[1:])


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:stops[w]]``. Text ``t`` covers the word indices
    ``[offsets[t], offsets[t + 1])``. In ``data``, it starts at ``byte_offsets[t]`` and is
    terminated by a newline.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        data, self.byte_offsets = concat_texts(texts, b"\n")
        self.data = data.lower() if rule.lower_case else data
        word_byte_table = bytes(code not in rule.separators for code in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.stops = boundaries.reshape(-1, 2).T.copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``length``-word n-gram within a text, and the count per text."""
        ngram_counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), ngram_counts

    def hash_runs(
        self, start: np.ndarray | slice, stop: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span ``[start, stop)``, ignoring separators."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start]
        ).view(np.int64)

    def join_runs(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Join each word span ``[start, stop)`` into a string, separated by single spaces."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        span_words = words_and_separators.take(2 * concat_ranges(start, stop - start))
        spans = pa.LargeListArray.from_arrays(
            sizes_to_offsets(stop - start), span_words
        )
        return pc.binary_join(spans, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash prefix sums, and the inverse powers that shift a span to position 0."""

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self), base, np.uint64))

        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            hash_bytes(self.data, self.starts, self.stops)
            * compute_powers(GOLDEN_RATIO_64),
            out=prefix_sums[1:],
        )
        return prefix_sums, compute_powers(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
