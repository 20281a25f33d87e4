import pytest

from farehouse.llm.contamination import decontaminate, find_contamination
from farehouse.llm.groups import split_by_digest_filter, text_digest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_order,
    get_span_positions,
    generate_text,
    make_ngrams,
    extract_words,
)

QUESTION = generate_text("question", 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, f"{generate_text('other', 4)} {' '.join(QUESTION[5:16])}"),
    (2, "Only three, words"),
    (3, "x"),
    (None, generate_text("unnamed", 10)),
    *[(4, None), (5, ""), (6, "?!")],
    *[
        (20 + seed, generate_text(f"item {seed}", 5 + seed, vocabulary=2))
        for seed in range(3, 12)
    ],
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        " ".join(
            [
                generate_text(n, n),
                *QUESTION[n : n + 9 + n % 3],
                generate_text(-n, n % 2),
            ]
        )
        for n in range(20)
    ],
    *["-- ".join(QUESTION).encode().upper().decode(), "only THREE_words", "only three"],
    *[generate_text(seed, 40, vocabulary=2) for seed in range(30)],
    *[generate_text("unnamed", 10)] * 2,
    f"{generate_text('very long', 150_000)} {' '.join(QUESTION[-10:])}",
]


def extract_normalized_words(text):
    return extract_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True)


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 8], ids=["roomy filter", "saturated filter"]
)
def test_hits_match_brute_force_ngram_search(
    spark, documents, odd_ids, monkeypatch, filter_bytes
):
    monkeypatch.setattr("farehouse.llm.contamination.MAX_FILTER_BYTES", filter_bytes)
    item_ids_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = extract_normalized_words(text)
        for ngram in make_ngrams(words, min(len(words), 10)) if words else ():
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)

    docs = documents(TEXTS, odd_ids(len(TEXTS)), clashing=["n_hit", "item_id"])
    result = find_contamination(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, "item_id INT, text STRING")
    )
    for text, row in zip(TEXTS, collect_in_order(result), strict=True):
        words = extract_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(make_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        assert (get_span_positions(row["hits"]), row["item_ids"]) == (
            hit_positions,
            sorted(matched_ids - {None}),
        )
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert (row["contaminated"], row["item_id"]) == (bool(hit_positions), "mine")


def test_empty_benchmark_produces_no_hits(spark, documents):
    empty_benchmark = spark.createDataFrame([], "item_id STRING, text STRING")
    rows = collect_in_order(
        find_contamination(documents(["a b", None]), empty_benchmark)
    )
    assert [(row["n_words"], row["contaminated"]) for row in rows] == [
        (2, False),
        (0, False),
    ]


@pytest.mark.parametrize(
    "sieve_words", [1 << 21, 1], ids=["roomy sieve", "crowded sieve"]
)
def test_decontaminate_removes_only_contaminated_rows(
    spark, documents, monkeypatch, sieve_words
):
    monkeypatch.setattr("farehouse.llm.groups.SIEVE_WORDS", sieve_words)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(n, 5)} {'xy'[n % 2]}" for n in range(200)),
    ]
    docs = documents(texts, [None, 1, 2, 1, 3, 4, 5] * 31, clashing=["contaminated"])
    clean_docs = decontaminate(
        docs, spark.createDataFrame([(1, "X")], "item_id INT, text STRING")
    )
    assert collect_in_order(clean_docs) == [
        row
        for row in collect_in_order(docs)
        if "x" not in extract_normalized_words(row["text"])
    ]


def test_digest_filter_selects_only_matching_rows_as_join_candidates(documents):
    docs = documents([str(number) for number in range(2000)])
    candidates, unmatched = split_by_digest_filter(
        docs, docs.filter("row < 20").select(text_digest().alias("digest"))
    )
    assert [row["row"] for row in collect_in_order(candidates)] == list(range(20))
    assert (unmatched.count(), unmatched.columns) == (1980, docs.columns)
