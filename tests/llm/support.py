"""Synthetic texts and plain Python reference implementations for testing the operators."""

import os
import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farehouse import plain_sql

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Synthetic texts designed to exercise edge cases.
EDGE_CASE_TEXTS = [
    *[None, None, "", "", " ", "\n", " \t\r\n\v\f ", "x", "x", "\x00", "123 456"],
    *["  two  spaces   between ", "Ünïcödé ÀB àb 日本語のテキスト 😀😀"],
    "no\u00a0break\u00a0  and\u2003  em",
    *[
        "<s> </s> <unk> <|endoftext|> a<|endoftext|>  <|endoftext|>b",
        "it's\n\n  they're\t 'll",
    ],
    "x" * 3000,
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference(name: str, texts) -> list[list[int]]:
    """Return the token IDs of each full text by calling the tokenizer's library directly."""
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def generate_text(seed: object, length: int, vocabulary: int = 50_000) -> str:
    """Generate ``length`` synthetic words. A small vocabulary makes n-grams repeat by chance."""
    rng = Random(str(seed))
    syllables = "ka lo mi nu pe ra si to vé zu".split()
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(length))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def extract_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False
) -> list:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def make_ngrams(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def get_span_positions(spans: list[dict]) -> set[int]:
    assert all(prev["stop"] < curr["start"] for prev, curr in zip(spans, spans[1:]))
    return {
        position for span in spans for position in range(span["start"], span["stop"])
    }


def collect_in_order(df) -> list[dict]:
    """Collect a DataFrame as dicts, sorted by its ``row`` column."""
    return df.toArrow().sort_by("row").to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(plain_sql.build_query(query_name)).to_arrow_table()
