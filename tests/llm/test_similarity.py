from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from random import Random

import numpy as np
import pytest

from farehouse.llm import similarity
from farehouse.llm.similarity import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
    suffix_overlap_bound,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_order,
    generate_text,
    make_ngrams,
    extract_words,
)
from tests.support.compare import rows


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


CHAIN_WORDS = generate_text("chain", 400).split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["Two Words", "two\n words", "two words more", "la " * 5, "la " * 50, "la " * 4],
    *[generate_text("boundary", length) for length in (104, 84)],
    *[generate_text("just under", length) for length in (104, 83)],
    *[" ".join(CHAIN_WORDS[start : start + 100]) for start in range(0, 300, 9)],
    *[
        apply_random_edits(generate_text(seed % 3, 90), seed, seed % 4)
        for seed in range(150)
    ],
    *[
        apply_random_edits(generate_text("very long", 120_000), seed, 50)
        for seed in range(2)
    ],
]


def make_shingles(text, length):
    words = extract_words(text, lower=True)
    return set(make_ngrams(words, min(length, len(words)))) if words else set()


def links(texts, threshold, length):
    shingle_sets = [make_shingles(text, length) for text in texts]
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - overlap
        if overlap and overlap >= Fraction(str(threshold)) * union_size:
            yield left, right, overlap / union_size


@pytest.mark.parametrize("threshold, length", [(0.8, 5), (0.9, 2)])
def test_near_duplicate_groups_match_brute_force(
    documents, odd_ids, monkeypatch, threshold, length
):
    monkeypatch.setattr(similarity, "TILE_SIDE", 8)
    doc_ids = odd_ids(len(TEXTS))[::-1]
    components = {i: {i} for i in range(len(TEXTS))}
    for left, right, _ in links(TEXTS, threshold, length):
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    docs = documents(TEXTS, doc_ids, clashing=["component_id", "is_first"])
    results = collect_in_order(find_near_duplicate_groups(docs, threshold, length))
    for text, row in zip(TEXTS, results, strict=True):
        non_null_ids = {doc_ids[member] for member in components[row["row"]]} - {None}
        assert row["component_id"] == min(non_null_ids, default=None)
        assert (row["n_shingles"], row["is_first"]) == (
            len(make_shingles(text, length)),
            "mine",
        )


def test_similar_pairs_match_brute_force_over_distinct_texts(documents):
    digests = [sha256((text or "").encode()).digest() for text in TEXTS]
    expected = {
        (*sorted((digests[left], digests[right])), jaccard)
        for left, right, jaccard in links(TEXTS, 0.8, 5)
        if TEXTS[left] != TEXTS[right]
    }
    pairs_df, members_df = find_similar_pairs(documents(TEXTS))
    assert rows(pairs_df) == sorted(expected)
    assert rows(members_df) == list(enumerate(digests))


def test_link_counts_match_brute_force(documents, odd_ids):
    expected = Counter(
        node for *endpoints, _ in links(TEXTS, 0.8, 5) for node in endpoints
    )
    results = collect_in_order(
        count_links(documents(TEXTS, odd_ids(len(TEXTS)), clashing=["n_links"]))
    )
    assert [row["n_links"] for row in results] == [
        expected[i] for i in range(len(TEXTS))
    ]
    assert count_links(documents([])).isEmpty()


@pytest.mark.parametrize("threshold, length", [(0.8, 5), (0.9, 2)])
def test_links_are_counted_once_across_strips(
    documents, monkeypatch, threshold, length
):
    monkeypatch.setattr(similarity, "STRIP_TEXTS", 8)
    monkeypatch.setattr(similarity, "STRIP_SHINGLES", 50_000)
    expected = Counter(
        node for *endpoints, _ in links(TEXTS, threshold, length) for node in endpoints
    )
    results = collect_in_order(
        find_near_duplicate_groups(documents(TEXTS), threshold, length, with_links=True)
    )
    assert [row["n_links"] for row in results] == [
        expected[i] for i in range(len(TEXTS))
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the candidate pairs submitted for verification."""
    pairs = []
    original_verified = similarity._PrefixJoin.verified

    def record_and_verify(prefix_join, candidates):
        pairs.extend(rows(candidates, "text_no", "other"))
        return original_verified(prefix_join, candidates)

    monkeypatch.setattr(similarity._PrefixJoin, "verified", record_and_verify)
    return pairs


def test_hub_without_matches_is_replaced(documents, compared):
    body = generate_text("hot", 100)
    footer = generate_text("footer", 60)
    near_duplicates = [f"{body} {i}" for i in range(400)]
    unrelated_texts = [f"{generate_text(seed, 60)} {footer}" for seed in range(1500)]
    groups_df = find_near_duplicate_groups(
        documents([*near_duplicates, f"{body} {footer}", *unrelated_texts])
    )
    assert rows(groups_df, "doc_id", "component_id") == [
        (n, n * (n >= 400)) for n in range(1901)
    ]
    assert len(set(compared)) == len(compared) < 5 * len(near_duplicates)


def test_deduplicates_large_group_with_few_comparisons(documents, compared):
    near_duplicates = [
        f"{apply_random_edits(generate_text('hot', 200), seed, 1)} {seed}"
        for seed in range(1000)
    ]
    texts = [
        *near_duplicates,
        near_duplicates[0],
        near_duplicates[0],
        "alone",
        "alone",
        None,
        None,
        " ",
    ]
    docs = documents(texts, [*range(5, 1005), 5, None, None, None, 1, 1, 2])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (None, "alone"),
        (1, None),
        (1, None),
        (2, " "),
        (5, near_duplicates[0]),
    ]
    assert rows(deduplicated_df, "doc_id", "text") == expected
    assert len(set(compared)) == len(compared) < 5 * len(near_duplicates)


def test_suffix_overlap_bound_never_underestimates_and_often_prunes():
    rng, n_pruned = np.random.default_rng(3), 0
    for _ in range(500):
        left, right = (
            np.unique(rng.integers(60, size=rng.integers(1, 50))) for _ in "ab"
        )
        bound = suffix_overlap_bound(left, right)
        assert len(np.intersect1d(left, right)) <= bound <= min(len(left), len(right))
        n_pruned += bound < min(len(left), len(right))
    assert n_pruned > 250
