"""Broadcast tokenizers that cache their output per pre-token.

A pre-token is a word with its leading spaces. Tokens never cross pre-token boundaries, so a text's
ids are the concatenation of its pre-tokens' ids, and a repeated word only needs encoding once.
"""

import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer as JsonProcessor

from farehouse.llm.arrays import to_list_array, hash_bytes
from farehouse.llm.words import concat_texts, hash_strings

MAX_FILE_BYTES = 64 << 20
# Sizes of each Python worker's cache (about a million words) and of its hash index.
CACHE_BYTES = 48 << 20
CACHE_SLOTS = 1 << 22

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# A protobuf ``normalizer_spec`` that disables the character map, dummy prefix and whitespace
# collapsing. Appending it to a SentencePiece model overrides those three fields.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_PROBE_TEXT = " It's one of  the 12 tests:\n\n  in the end,   (déjà vu) it\t works. "


class PreTokens:
    """The pre-token ``strings`` of a batch of texts; text ``t`` starts at index ``offsets[t]``."""

    def __init__(self, texts: pa.Array):
        self._data, text_offsets = concat_texts(texts)
        padded = np.frombuffer(b"  " + self._data, np.uint8)
        spaces = np.flatnonzero(padded[2:] == ord(" "))
        is_boundary = np.zeros(len(self._data) + 1, bool)
        is_boundary[spaces] = ~_may_end_in_white_space()[
            padded[spaces], padded[spaces + 1]
        ]
        is_boundary[text_offsets] = True
        self._edges = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(self._edges, text_offsets)
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        self.strings = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each pre-token."""
        return hash_bytes(self._data, self._edges[:-1], self._edges[1:])


class IdCache:
    """A hash-indexed cache of token ids per string, backed by flat arrays and cleared when full."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._clear()

    def ids_of(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct strings, encoding and caching misses."""
        if self._strings.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        slots = hash_strings(strings) % CACHE_SLOTS
        entries = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._strings.as_strings().take(entries), strings)
        )
        entries[misses] = self._entries[slots[misses]] = len(self._ids) + np.arange(
            len(misses)
        )
        self._add(strings.take(misses))
        return self._ids.as_id_lists().take(entries)

    def _clear(self) -> None:
        """Reset the cache to entry 0, the empty string, with all slots pointing to it."""
        self._entries = np.zeros(CACHE_SLOTS, np.int32)
        self._strings, self._ids = _GrowingArray(), _GrowingArray()

    def _add(self, strings: pa.Array) -> None:
        encoded = map(self._encode, strings.to_numpy(zero_copy_only=False))
        ids = pa.array(encoded, pa.list_(pa.int32()))
        self._strings.extend(*concat_texts(strings))
        self._ids.extend(ids.flatten().to_numpy().tobytes(), ids.offsets.to_numpy())


class _GrowingArray:
    """Arrow offset and value buffers that grow in place, initialized with one empty entry."""

    def __init__(self):
        self._offsets = array("i", [0, 0])
        self._values = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return 4 * len(self._offsets) + len(self._values)

    def extend(self, values: bytes, offsets: np.ndarray) -> None:
        self._offsets.frombytes(
            (offsets[1:] + self._offsets[-1]).astype(np.int32).tobytes()
        )
        self._values += values

    def as_strings(self) -> pa.Array:
        buffers = pa.py_buffer(self._offsets), pa.py_buffer(self._values)
        return pa.StringArray.from_buffers(len(self), *buffers)

    def as_id_lists(self) -> pa.ListArray:
        return to_list_array(
            np.asarray(self._offsets), np.frombuffer(self._values, np.int32)
        )


class Tokenizer(ABC):
    """A wrapper for a tokenizer file's bytes. Each process lazily parses it and creates a cache."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @property
    @abstractmethod
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens for ``encode_part``. Null texts produce no pre-tokens."""

    @abstractmethod
    def encode_part(self, text: str) -> list[int]:
        """Encode one or more pre-tokens with the underlying library, bypassing the cache."""

    def check_pre_tokens(self) -> None:
        """Raise if tokens cross word boundaries, since caching would then change the output."""
        strings = self.pre_tokens(pa.array([_PROBE_TEXT])).strings
        if self.ids_of(strings).flatten().to_pylist() != self.encode_part(
            "".join(strings.to_pylist())
        ):
            raise ValueError("this tokenizer does not encode a text word by word")

    def ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, using this worker's cache."""
        dict_array = pre_tokens.cast(pa.string()).dictionary_encode()
        return self._cache.ids_of(dict_array.dictionary).take(dict_array.indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offset."""
        pre_tokens = self.pre_tokens(texts)
        ids = self.ids_of(pre_tokens.strings)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[pre_tokens.offsets]

    @cached_property
    def _cache(self) -> IdCache:
        return IdCache(self.encode_part)


class JsonTokenizer(Tokenizer):
    """A Hugging Face ``.json`` tokenizer, with padding and truncation disabled."""

    @cached_property
    def processor(self) -> JsonProcessor:
        """The underlying Hugging Face tokenizer."""
        processor = JsonProcessor.from_buffer(self.content)
        processor.no_padding()
        processor.no_truncation()
        return processor

    @property
    def vocabulary_size(self) -> int:
        return max(self.processor.get_vocab().values()) + 1

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        return PreTokens(texts)

    def encode_part(self, text: str) -> list[int]:
        return self.processor.encode(text, add_special_tokens=False).ids


class PieceTokenizer(Tokenizer):
    """A SentencePiece ``.model`` tokenizer."""

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The underlying SentencePiece processor, for use on full texts."""
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def pieces(self) -> frozenset[str]:
        """The literal text pieces, excluding control, unknown, byte and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = (
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        )
        return frozenset(map(model.id_to_piece, ids))

    @property
    def vocabulary_size(self) -> int:
        return len(self.processor)

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        normalized = map(self.processor.normalize, texts.fill_null("").to_pylist())
        with_spaces = [text.replace(SPACE_MARK, " ") for text in normalized]
        return PreTokens(pa.array(with_spaces, pa.string()))

    def encode_part(self, text: str) -> list[int]:
        return self._unnormalized.encode(text)

    def check_pre_tokens(self) -> None:
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.pieces):
            raise ValueError("this tokenizer has pieces that reach across words")
        super().check_pre_tokens()

    @cached_property
    def _unnormalized(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content + _NO_NORMALIZER)


def read_tokenizer_file(path: str) -> bytes:
    """Read a local file small enough to broadcast. Bare names resolve under ``TOKENIZER_DIR``."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer")
    return file.read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load, validate and broadcast a ``Tokenizer``, so executors need no copy of the file."""
    tokenizer_cls = JsonTokenizer if str(path).endswith(".json") else PieceTokenizer
    tokenizer = tokenizer_cls(read_tokenizer_file(path))
    tokenizer.check_pre_tokens()
    return spark.sparkContext.broadcast(tokenizer)


@cache
def _may_end_in_white_space() -> np.ndarray:
    """Build a lookup from a string's last two UTF-8 bytes to whether it may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0xD800))):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
