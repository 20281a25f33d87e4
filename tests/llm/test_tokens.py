"""Test token counts and token files against the reference tokenizer libraries."""

import json
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm.shards import CorruptShardError, ShardReader, pack, unpack
from farehouse.llm.token_counts import LengthTable, count_tokens, build_length_table
from farehouse.llm.token_files import read_token_files, write_token_files
from farehouse.llm.tokenizing import IdCache
from tests.llm.support import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    encode_with_reference,
    collect_in_order,
    generate_text,
    tokenizer_path,
)
from tests.support.compare import rows
from tests.support.plans import get_physical_plan

random = Random(4)
TEXT_FRAGMENTS = [
    *"    ab1.'\n\t\x1f\u00a0\u0085\u2003\u3000▁éà",
    "'s",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(random.choices(TEXT_FRAGMENTS, k=30)) for _ in range(500)),
    generate_text("very long", 120_000, vocabulary=2000),
]


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, BYTE_TOKENIZER, "word_bpe_49k.json"]
)
def test_counts_are_exact_for_lookup_hits_and_misses_without_shuffle(documents, name):
    docs = documents(TEXTS, clashing=["n_tokens"])
    counts_df = count_tokens(docs, name, build_length_table(docs, name, entries=1500))
    assert [row["n_tokens"] for row in collect_in_order(counts_df)] == list(
        map(len, encode_with_reference(name, TEXTS))
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_length_table_handles_slot_collisions():
    hashes = np.arange(60, dtype=np.uint64) << 32
    table = LengthTable(hashes[:50], np.arange(50))
    assert table.look_up(hashes).tolist() == [*range(50), *[0] * 10]


def test_id_cache_handles_collisions_and_overflow(monkeypatch):
    monkeypatch.setattr("farehouse.llm.tokenizing.CACHE_SLOTS", 16)
    monkeypatch.setattr("farehouse.llm.tokenizing.CACHE_BYTES", 1000)
    cache = IdCache(lambda word: list(word.encode()))
    for seed in range(50):
        words = sorted(set(generate_text(seed, seed % 20, vocabulary=30).split()))
        ids = cache.ids_of(pa.array(words, pa.string()))
        assert ids.to_pylist() == [list(word.encode()) for word in words]


def test_rejects_tokenizer_that_cannot_encode_words_independently(documents, tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    (config_path := tmp_path / "prefixing.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "x"}})
    )
    with pytest.raises(ValueError, match="word by word"):
        count_tokens(documents([]), str(config_path))


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_minimal_and_lossless(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(1 << bits, size=count)
        ids[:1] = (1 << bits) - 1
        packed_int = sum(int(value) << i * bits for i, value in enumerate(ids))
        assert pack(ids, bits) == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack(pack(ids, bits), bits)[:count].tolist() == ids.tolist()


@pytest.mark.parametrize(
    "name, bits", [(SENTENCEPIECE_MODEL, 15), (BYTE_TOKENIZER, 16)]
)
def test_token_files_contain_all_rows_in_doc_id_order(
    spark, documents, odd_ids, tmp_path, name, bits
):
    input_doc_ids = odd_ids(len(TEXTS))[::-1]
    output_dir = tmp_path / "token files"
    docs = documents(TEXTS, input_doc_ids, clashing=["origin", "ids"])
    manifest = write_token_files(
        docs.union(docs), str(output_dir), name, 2, 100, block_ids=64
    )
    (output_dir / "tokens-of-a-lost-task.bin").write_bytes(b"made-up leftovers")

    results = rows(read_token_files(spark, str(output_dir)), "start", "doc_id", "ids")
    offsets, doc_ids, tokens = zip(*results)
    expected = 2 * [
        (doc_id, [*ids, 2])
        for doc_id, ids in zip(input_doc_ids, encode_with_reference(name, TEXTS))
    ]
    assert sorted(zip(doc_ids, tokens), key=str) == sorted(expected, key=str)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(offsets) == [0, *accumulate(map(len, tokens))][:-1]

    token_stream = [token for ids in tokens for token in ids]
    for filename, shard_offset, n_ids in rows(manifest, "file", "start", "n_ids"):
        shard = ShardReader(pa.memory_map(str(output_dir / filename)))
        start, stop = sorted(random.choices(range(n_ids + 1), k=2))
        assert (
            shard.ids(start, stop).tolist()
            == token_stream[shard_offset + start : shard_offset + stop]
        )
        assert (shard.bits, shard.document(0).tolist()) == (
            bits,
            tokens[offsets.index(shard_offset)],
        )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), name, 2)


def test_shard_corruption_is_detected_on_read(documents, tmp_path):
    write_token_files(
        documents([generate_text(1, 100)]),
        str(tmp_path),
        SENTENCEPIECE_MODEL,
        2,
        block_ids=8,
    )
    content = next(tmp_path.glob("*.bin")).read_bytes()
    # Flip a bit in the first byte to corrupt block 0.
    shard = ShardReader(pa.BufferReader(bytes([content[0] ^ 1]) + content[1:]))
    assert len(shard.ids(8, 20)) == 12
    with pytest.raises(CorruptShardError, match="block 0"):
        shard.ids(7, 20)
    with pytest.raises(CorruptShardError):
        ShardReader(pa.BufferReader(content[:-1]))
