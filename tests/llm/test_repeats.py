from collections import Counter

import pytest

from farehouse.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_order,
    get_span_positions,
    generate_text,
    make_ngrams,
    extract_words,
)

PASSAGE = generate_text("passage", 60).split()
PLANTED_REPEAT_TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        generate_text("copied", 35),
        generate_text("copied", 35),
        generate_text("too short", 34),
        generate_text("too short", 34),
    ],
    *[
        " ".join(
            [
                generate_text(n, n),
                *PASSAGE[n : n + 33 + n % 5],
                generate_text(-n, n % 3),
            ]
        )
        for n in range(25)
    ],
    *[
        "\n".join(PASSAGE[20:]),
        " ".join(PASSAGE).upper(),
        "la " * 35,
        "li " * 36,
        "a b c " * 500,
    ],
    f"{generate_text('twice', 40)} between {generate_text('twice', 40)}",
    f"{generate_text('very long', 150_000)} {generate_text('copied', 35)} end",
]
RANDOM_REPEAT_TEXTS = [
    generate_text(seed, seed % 90, vocabulary=3) for seed in range(300)
]


@pytest.mark.parametrize(
    "texts, min_words, gram",
    [(PLANTED_REPEAT_TEXTS, 35, 12), (RANDOM_REPEAT_TEXTS, 10, 3)],
    ids=["planted", "by chance"],
)
def test_repeats_match_brute_force(documents, odd_ids, texts, min_words, gram):
    docs = documents(texts, odd_ids(len(texts)), clashing=["n_words", "repeats"])
    results = collect_in_order(remove_repeats(docs, min_words, gram))
    ngram_counts = Counter(
        ngram for text in texts for ngram in make_ngrams(extract_words(text), min_words)
    )
    for text, row in zip(texts, results, strict=True):
        words = extract_words(text)
        starts = [
            start
            for start, ngram in enumerate(make_ngrams(words, min_words))
            if ngram_counts[ngram] > 1
        ]
        repeated_positions = {
            start + offset for start in starts for offset in range(min_words)
        }
        assert get_span_positions(row["repeats"]) == repeated_positions
        assert (row["n_words"], row["n_repeated"]) == (
            len(words),
            len(repeated_positions),
        )
        assert extract_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in repeated_positions
        ]
        assert repeated_positions or row["text"] == text
        assert row["digest"] == row["odd.name"] == "mine"


def test_preserves_formatting_around_removed_spans(documents):
    texts = ["One.\n\na b c\nTwo.\n", " Three:  a b\tc \n", "a b c"]
    results = collect_in_order(remove_repeats(documents(texts), min_words=3, gram=2))
    assert [row["text"] for row in results] == ["One.\n\nTwo.\n", " Three:", ""]


def test_rejects_ngram_longer_than_window(documents):
    with pytest.raises(ValueError, match="does not fit"):
        remove_repeats(documents([]), min_words=5)
