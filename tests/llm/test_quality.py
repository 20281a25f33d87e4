from collections import Counter

import numpy as np
import pytest

from farehouse.llm.isolation import IsolationForest
from farehouse.llm.quality import fit_quality_model, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_order,
    generate_text,
    make_ngrams,
    extract_words,
)

GOOD_TEXTS = [generate_text(seed, 40 + seed) for seed in range(100)]
# Synthetic low-quality texts.
JUNK_TEXTS = [
    text.replace(" ", separator)
    for text in GOOD_TEXTS[:10]
    for separator in (" | ", "$$$ ")
]
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngram_counts = Counter(make_ngrams(words, 8))
    starts = [
        start
        for start, ngram in enumerate(make_ngrams(words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(8)})
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture
def labels(spark):
    return lambda label_rows: spark.createDataFrame(
        label_rows, "doc_id BIGINT, quality INT"
    )


@pytest.mark.parametrize("labelled", [[], [(20, 1), (22, 1)], [(20, 0)]])
def test_only_base_rules_apply_without_both_label_classes(documents, labels, labelled):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n\n\n a\na\r\n \n \na #<>",
        *[generate_text("edge", n_words) for n_words in (19, 20)],
        *[
            f"{generate_text(1, 15)} {generate_text(2, n_words)} {generate_text(1, 15)}"
            for n_words in (69, 70)
        ],
        *[
            "la " * 8,
            "la " * 9,
            generate_text("very long", 150_000, vocabulary=5),
            *JUNK_TEXTS[:2],
        ],
    ]
    docs = documents(texts, clashing=["n_words", "kept"])
    results = collect_in_order(
        score_quality(docs, fit_quality_model(docs, labels(labelled)))
    )
    actual = [tuple(row[name] for name in BASE_COLUMNS) for row in results]
    assert actual == list(map(base_statistics, texts))
    assert all(row["kept"] != row["base_failed"] for row in results)


def test_rejects_unlabelled_junk_and_keeps_clean_text(documents, labels):
    texts = GOOD_TEXTS + JUNK_TEXTS
    label_rows = [
        (doc_id, int(doc_id < len(GOOD_TEXTS))) for doc_id in range(0, len(texts), 3)
    ]
    label_rows += [label_rows[0], (1, None), (None, 0), (2, 0), (2, 1), (999, 0)]
    docs = documents(texts)
    results = collect_in_order(
        score_quality(
            docs, fit_quality_model(docs, labels(label_rows), max_examples=30)
        )
    )
    assert [row["kept"] for row in results] == [True] * len(GOOD_TEXTS) + [False] * len(
        JUNK_TEXTS
    )


def test_isolation_forest_detects_outliers_even_on_constant_feature():
    points = np.column_stack(
        [np.random.default_rng(0).uniform(0.4, 0.5, 500), np.zeros(500)]
    )
    forest = IsolationForest.grow(points, trees=50, per_tree=128, seed=0)
    outliers = np.array([[0.45, 0.3], [0.9, 0.0]])
    assert forest.path_lengths(outliers).max() < forest.path_lengths(points).min() / 2
