import struct
from functools import reduce
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from farehouse.llm.pieces import (
    find_best_states,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
    max_plus,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    collect_in_order,
    generate_text,
    tokenizer_path,
)

random = Random(2)
# Synthetic texts in which many chunks have no token boundary common to all segmentations.
UNBROKEN_TEXTS = [
    *[
        f"{prefix}{pattern * 333}"
        for pattern in (" ", "-", "a", "ab", "=\n")
        for prefix in ("", "x")
    ],
    *[
        "".join(random.choices(alphabet, k=500))
        for alphabet in ("etaoin", "-=* ", "日本語𓀀e\U0010ffff")
    ],
]


def make_unigram_model(scores):
    """Serialize a synthetic unigram model as protobuf: `<unk>`, then each piece with its score."""

    def serialize_piece(text, score, piece_type):
        text_bytes = text.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text_bytes),
            text_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


@pytest.mark.parametrize("chunk_chars", [37, 32_768])
def test_chunked_encoding_matches_whole_text_encoding(documents, odd_ids, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        *UNBROKEN_TEXTS,
        *[generate_text("long", 4 * chunk_chars)] * 2,
        "a ▁▁ b▁" * 20,
    ]
    docs = documents(
        texts, odd_ids(len(texts)), clashing=["piece_ids", "chunk", "document"]
    )
    results = collect_in_order(
        decode_pieces(
            encode_pieces(docs, SENTENCEPIECE_MODEL, chunk_chars), SENTENCEPIECE_MODEL
        )
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(SENTENCEPIECE_MODEL)
    )
    for text, row in zip(texts, results, strict=True):
        assert row["piece_ids"] == reference_tokenizer.encode(text or "")
        assert row["decoded"] == (text or "").replace("▁", " ")
        assert (row["text"], row["chunk"]) == (text, "mine")


def test_unigram_segmentation_score_matches_sentencepiece(documents, tmp_path):
    words = ("".join(random.choices("ab", k=random.randint(2, 5))) for _ in range(40))
    scores = {
        piece: -random.randrange(64, 640) / 64
        for piece in ("a", "b", "▁", "▁a", *words)
    }
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(make_unigram_model(scores))
    reference_tokenizer = SentencePieceProcessor(model_file=str(model_path))
    texts = [
        "".join(random.choices(alphabet, k=400))
        for alphabet in ("ab", "aaab", "ab ", "ab???") * 3
    ]
    results = collect_in_order(
        encode_pieces(documents([*texts, " " * 50]), str(model_path), chunk_chars=11)
    )
    for row in results:
        actual_ids = row["piece_ids"]
        reference_ids = reference_tokenizer.encode(row["text"])
        assert reference_tokenizer.decode(actual_ids) == reference_tokenizer.decode(
            reference_ids
        )
        assert sum(map(reference_tokenizer.get_score, actual_ids)) == sum(
            map(reference_tokenizer.get_score, reference_ids)
        )


@pytest.mark.parametrize("chunks", range(1, 9))
def test_find_best_states_returns_highest_scoring_path(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 5, chunks - 1), 1]
    matrices = [rng.integers(9, size=shape) for shape in zip(sizes, sizes[1:])]
    states = find_best_states(matrices)
    transitions = zip(matrices, states[:-1], states[1:], strict=True)
    assert (
        sum(matrix[src, dst] for matrix, src, dst in transitions)
        == reduce(max_plus, matrices)[0, 0]
    )


def test_invalid_ids_decode_to_null(spark):
    data = enumerate([None, [32_000], [-1], [None], [], [264]])
    df = spark.createDataFrame(data, "row INT, piece_ids ARRAY<INT>")
    decoded = [
        row["decoded"]
        for row in collect_in_order(decode_pieces(df, SENTENCEPIECE_MODEL))
    ]
    assert decoded == [None, None, None, None, "", "a"]


def test_reports_failed_round_trip(documents):
    results = collect_in_order(
        encode_and_verify(documents(["a b", "a▁b", None]), SENTENCEPIECE_MODEL)
    )
    actual = [(row["n_tokens"], row["round_trip"]) for row in results]
    assert actual == [(2, True), (2, False), (0, True)]


def test_verifies_chunked_and_short_texts_consistently(documents):
    texts = [*EDGE_CASE_TEXTS, *UNBROKEN_TEXTS, "a▁b", "a▁b " * 40]
    docs = documents(texts, clashing=["round_trip", "piece_ids"])
    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(SENTENCEPIECE_MODEL)
    )
    for text, row in zip(
        texts,
        collect_in_order(encode_and_verify(docs, SENTENCEPIECE_MODEL, 37)),
        strict=True,
    ):
        expected_ids = reference_tokenizer.encode(text or "")
        assert (row["piece_ids"], row["n_tokens"]) == (expected_ids, len(expected_ids))
        assert row["round_trip"] == ("▁" not in (text or "")) and "text" not in row
