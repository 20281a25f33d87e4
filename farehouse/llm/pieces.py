"""SentencePiece encoding and decoding, with very large documents encoded across many tasks.

An encoding is the best path through a text's piece lattice, and best paths compose by max-plus
products. A long text can therefore be split into chunks at fixed offsets, even inside words:

1. The states at a chunk boundary are the pieces that could span it. Each chunk yields a transfer
   matrix with the best score from every entry state to every exit state.
2. A document's matrices are multiplied pairwise in a tree reduction. The downward pass selects the
   state at each boundary.
3. Once its entry and exit states are known, each chunk is backtraced independently.

For unigram models, piece scores determine the path. For BPE, a sequence of pieces is a text's
encoding if and only if every adjacent pair is the encoding of its own text (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). States inconsistent with the BPE merges score negative
infinity, and the only finite path is exactly the library's encoding of the whole text.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import sizes_to_offsets, list_lengths, segment_sums
from farehouse.llm.groups import get_shuffle_partitions
from farehouse.llm.steps import store
from farehouse.llm.tasks import (
    Columns,
    map_slices,
    temp_column_name,
    with_computed_columns,
)
from farehouse.llm.tokenizing import PieceTokenizer, read_tokenizer_file

# The (start, stop) offsets of the piece spanning a boundary. An empty span only marks a piece start.
State = tuple[int, int]

CHUNK_CHARS = 32_768

_CHUNK_KEY_SCHEMA = "document BIGINT, chunk INT"
_STATE_TYPE = "ARRAY<INT>"


def encode_pieces(
    docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each ``text`` into ``piece_ids`` with a BPE or unigram model, without BOS or EOS.

    The IDs do not depend on ``chunk_chars``, except that ties between unigram paths are broken
    arbitrarily. Null or empty texts yield no IDs. Each row is encoded independently of other rows
    and columns, and empty input returns an empty DataFrame. Existing ``piece_ids`` are overwritten.
    """
    lattice_bc = docs.sparkSession.sparkContext.broadcast(
        PieceLattice(read_tokenizer_file(model))
    )

    def encode(texts: pa.Array) -> Columns:
        text_list = texts.fill_null("").to_pylist()
        return {
            "piece_ids": lattice_bc.value.processor.encode(text_list, num_threads=1)
        }

    short_docs, encoded_long_docs = _scan_long_texts(docs, lattice_bc, chunk_chars)
    return with_computed_columns(short_docs, encode, "piece_ids ARRAY<INT>").union(
        encoded_long_docs
    )


def decode_pieces(df: DataFrame, model: str, output_col: str = "decoded") -> DataFrame:
    """Decode ``piece_ids`` into ``output_col``, which is null if the IDs are null or any is invalid.

    The result is the original text as normalized by the model. As in the SentencePiece library, a
    literal U+2581 (the whitespace marker in pieces) decodes to a space.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(
        PieceTokenizer(read_tokenizer_file(model))
    )

    def decode(id_lists: pa.Array) -> Columns:
        processor = tokenizer_bc.value.processor
        offsets = sizes_to_offsets(list_lengths(id_lists))
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        invalid_mask = segment_sums((ids < 0) | (ids >= len(processor)), offsets) > 0
        invalid_mask |= id_lists.is_null().to_numpy(zero_copy_only=False)
        rows = zip(np.split(ids, offsets[1:-1]), invalid_mask)
        return {
            output_col: [
                None if invalid else processor.decode(row_ids.tolist())
                for row_ids, invalid in rows
            ]
        }

    return with_computed_columns(df, decode, f"`{output_col}` STRING", "piece_ids")


def encode_and_verify(
    docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace ``text`` with IDs as in ``encode_pieces``, and add ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the IDs decode to exactly the input text, treating null as empty.
    Encoding and decoding share one UDF, since each extra UDF costs another Python process per task.
    """
    lattice_bc = docs.sparkSession.sparkContext.broadcast(
        PieceLattice(read_tokenizer_file(model))
    )

    def verify(texts: pa.Array, precomputed_ids: pa.Array | None = None) -> Columns:
        processor = lattice_bc.value.processor
        text_list = texts.fill_null("").to_pylist()
        if precomputed_ids is None:
            ids = processor.encode(text_list, num_threads=1)
        else:
            ids = [
                row_ids.tolist()
                for row_ids in precomputed_ids.to_numpy(zero_copy_only=False)
            ]
        round_trip = [
            processor.decode(row_ids) == text for row_ids, text in zip(ids, text_list)
        ]
        return {
            "piece_ids": ids,
            "n_tokens": list(map(len, ids)),
            "round_trip": round_trip,
        }

    schema = "piece_ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN"
    short_docs, encoded_long_docs = _scan_long_texts(docs, lattice_bc, chunk_chars)
    verified_long_docs = with_computed_columns(
        encoded_long_docs, verify, schema, "text", "piece_ids"
    )
    return (
        with_computed_columns(short_docs, verify, schema)
        .union(verified_long_docs)
        .drop("text")
    )


class PieceLattice(PieceTokenizer):
    """Tokenization lattice for a chunk ``text[begin:end]`` of normalized text plus its context."""

    @cached_property
    def longest(self) -> int:
        """Maximum piece length in characters."""
        return max(map(len, self.pieces))

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the possible states at a chunk boundary."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        spans = self._pieces_over(text, boundary, boundary + 1)
        # For unigram models, only the start offset matters, not which piece starts there.
        states = {(start, start if self._is_unigram else stop) for start, stop in spans}
        return sorted(
            states
            if text[boundary] in self.pieces
            else states | {(boundary, boundary + 1)}
        )

    def transfer(
        self, text: str, entries: Sequence[State], exits: Sequence[State]
    ) -> np.ndarray:
        """Compute the best score from each entry state to each exit state, up to a shared constant.

        All paths converge at offsets that no piece spans. If any exist, the score between the
        first and last of them is the same for every entry and exit, so it is omitted.
        """
        interior = range(max(stop for _, stop in entries), exits[0][0] + 1)
        first, last = (
            self._meeting_place(text, positions)
            for positions in (interior, reversed(interior))
        )
        if not first:
            return self._scores(text, entries, exits)
        return max_plus(
            self._scores(text, entries, [first]), self._scores(text, [last], exits)
        )

    def backtrace(self, text: str, entry: State, exit_: State) -> list[int]:
        """Return the IDs from the entry piece (inclusive) to the exit piece (exclusive)."""
        ids = self.encode_part(text[entry[0] : exit_[1]])
        return ids[: len(ids) - len(self.encode_part(text[exit_[0] : exit_[1]]))]

    def _scores(
        self, text: str, entries: Sequence[State], exits: Sequence[State]
    ) -> np.ndarray:
        @cache
        def find_best_path(start: int, stop: int) -> tuple[bytes, float]:
            ids = np.array(self.encode_part(text[start:stop]), np.int32)
            return ids.tobytes(), self._piece_scores[ids].sum()

        def score(entry: State, exit_: State) -> float:
            (prefix, _), (suffix, suffix_score) = find_best_path(
                *entry
            ), find_best_path(*exit_)
            path, total = find_best_path(entry[0], exit_[1])
            return (
                total - suffix_score
                if path.startswith(prefix) and path.endswith(suffix)
                else -np.inf
            )

        return np.array([[score(entry, exit_) for exit_ in exits] for entry in entries])

    def _meeting_place(self, text: str, positions: Iterable[int]) -> State | None:
        split_points = (
            pos
            for pos in positions
            if not any(self._pieces_over(text, pos - 1, pos + 1))
        )
        return next(((pos, pos) for pos in split_points), None)

    def _pieces_over(self, text: str, begin: int, end: int) -> Iterator[State]:
        return (
            (start, stop)
            for start in range(begin, max(end - self.longest, 0) - 1, -1)
            for stop in range(end, min(start + self.longest, len(text)) + 1)
            if text[start:stop] in self.pieces
        )

    @cached_property
    def _piece_scores(self) -> np.ndarray:
        return np.array(
            [self.processor.get_score(id_) for id_ in range(self.vocabulary_size)]
        )

    @cached_property
    def _is_unigram(self) -> bool:
        """Probe for unigram-only n-best encoding, as the library does not expose the model type."""
        try:
            self.processor.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return False
        return True


def max_plus(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product, where max replaces sum and sum replaces product."""
    return (one[:, :, None] + other[None]).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state index at each boundary. The matrix product must be 1 by 1."""
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    parent_states = find_best_states(
        [max_plus(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry, exit_ in zip(pairs, parent_states, parent_states[1:]):
        states += [entry, int(np.argmax(left[entry] + right[:, exit_]))]
    return states + parent_states[len(pairs) :]


def _scan_long_texts(
    docs: DataFrame, lattice_bc: Broadcast, chunk_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the single-chunk documents unchanged, and the longer ones with ``piece_ids`` added.

    A single-chunk text has only one entry and one exit state, so it needs no scan or shuffle.
    """
    if chunk_chars < (min_chars := 2 * lattice_bc.value.longest):
        raise ValueError(
            f"a chunk must hold two pieces, which is {min_chars} characters"
        )
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    doc_id_col = temp_column_name()
    piece_ids_col = temp_column_name()
    long_docs = store(
        docs.filter(is_long).withColumn(doc_id_col, F.monotonically_increasing_id())
    )
    chunks = _split_into_chunks(
        long_docs.select(F.col(doc_id_col).alias("document"), "text"),
        lattice_bc,
        chunk_chars,
    )
    encoded = long_docs.join(
        _encode_by_scan(chunks, lattice_bc).toDF(doc_id_col, piece_ids_col), doc_id_col
    )
    return docs.filter(~is_long), encoded.withColumn(
        "piece_ids", F.col(piece_ids_col)
    ).drop(doc_id_col, piece_ids_col)


def _split_into_chunks(
    docs: DataFrame, lattice_bc: Broadcast, chunk_chars: int
) -> DataFrame:
    """Normalize, chunk and repartition texts, with one maximum piece length of context per side."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        lattice, chunks = lattice_bc.value, []
        for doc_id, text in zip(*batch.to_pydict().values()):
            text = lattice.processor.normalize(text)
            for chunk_index, start in enumerate(
                range(0, max(len(text), 1), chunk_chars)
            ):
                begin = min(start, lattice.longest)
                chunk_text = text[start - begin : start + chunk_chars + lattice.longest]
                chunks.append(
                    (
                        doc_id,
                        chunk_index,
                        chunk_text,
                        begin,
                        min(begin + chunk_chars, len(chunk_text)),
                    )
                )
        return dict(zip(("document", "chunk", "text", "begin", "end"), zip(*chunks)))

    chunks = map_slices(
        docs, split_batch, f"{_CHUNK_KEY_SCHEMA}, text STRING, begin INT, end INT"
    )
    return chunks.repartition(get_shuffle_partitions(docs), "document", "chunk")


def _encode_by_scan(chunks: DataFrame, lattice_bc: Broadcast) -> DataFrame:
    """Return each ``document`` with its IDs. The scan gathers only its matrices in a single task."""

    def compute_transfer_matrices(batch: pa.RecordBatch) -> Columns:
        lattice = lattice_bc.value
        columns = batch.to_pydict()
        entries = list(map(lattice.states, columns["text"], columns["begin"]))
        exits = list(map(lattice.states, columns["text"], columns["end"]))
        scores = [
            matrix.tolist()
            for matrix in map(lattice.transfer, columns["text"], entries, exits)
        ]
        return {**columns, "entries": entries, "exits": exits, "scores": scores}

    def select_boundary_states(matrices: pa.Table) -> pa.Table:
        ordered = matrices.sort_by("chunk")
        states = find_best_states(
            [np.array(scores) for scores in ordered["scores"].to_pylist()]
        )
        entry = [
            candidates[state] for candidates, state in zip(ordered["entries"], states)
        ]
        exit_ = [
            candidates[state] for candidates, state in zip(ordered["exits"], states[1:])
        ]
        selected = ordered.select(["document", "chunk"]).append_column(
            "entry", pa.array(entry)
        )
        return selected.append_column("exit", pa.array(exit_))

    def backtrace(batch: pa.RecordBatch) -> Columns:
        columns = batch.to_pydict()
        ids = map(
            lattice_bc.value.backtrace,
            columns["text"],
            columns["entry"],
            columns["exit"],
        )
        return {**columns, "ids": list(ids)}

    matrix_schema = f"entries ARRAY<{_STATE_TYPE}>, exits ARRAY<{_STATE_TYPE}>, scores ARRAY<ARRAY<DOUBLE>>"
    states = (
        map_slices(
            chunks, compute_transfer_matrices, f"{_CHUNK_KEY_SCHEMA}, {matrix_schema}"
        )
        .groupBy("document")
        .applyInArrow(
            select_boundary_states,
            f"{_CHUNK_KEY_SCHEMA}, entry {_STATE_TYPE}, exit {_STATE_TYPE}",
        )
    )
    chunks_with_states = chunks.join(states, ["document", "chunk"])
    encoded_chunks = map_slices(
        chunks_with_states, backtrace, f"{_CHUNK_KEY_SCHEMA}, ids ARRAY<INT>"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return encoded_chunks.groupBy("document").agg(F.flatten(sorted_chunks["ids"]))
