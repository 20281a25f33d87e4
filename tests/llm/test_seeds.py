"""Property-based tests for vectorized word splitting, n-gram hashing and winnowing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.seeds import winnow
from farehouse.llm.words import UNPUNCTUATED, VERBATIM, Words
from tests.llm.support import make_ngrams, extract_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.none() | st.text("aAé😀\x00,  \n\t", max_size=60), max_size=6
)
repetitive_texts_strategy = st.lists(
    st.lists(st.sampled_from("ab"), max_size=40).map(" ".join), max_size=4
)


@hypothesis_settings
@given(texts_strategy)
def test_word_splitting_matches_regex(batch):
    words = Words(pa.array(["skipped", *batch], pa.string())[1:], UNPUNCTUATED)
    expected = [
        extract_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True)
        for text in batch
    ]
    joined = words.join_runs(words.offsets[:-1], words.offsets[1:])
    assert joined.to_pylist() == [" ".join(word_list) for word_list in expected]


@hypothesis_settings
@given(
    st.lists(st.text("a\x00", min_size=1, max_size=20), max_size=60), st.integers(1, 3)
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(word_list, ngram_size):
    words = Words(pa.array([" ".join(word_list), "\n\n".join(word_list)]), VERBATIM)
    starts, _ = words.windows(ngram_size)
    hashes = words.hash_runs(starts, starts + ngram_size).tolist()
    ngrams = 2 * make_ngrams(word_list, ngram_size)
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


@hypothesis_settings
@given(repetitive_texts_strategy, st.integers(1, 4), st.integers(0, 6))
def test_winnow_selects_one_consistent_anchor_per_window(batch, ngram_size, max_offset):
    words = Words(pa.array(batch, pa.string()), VERBATIM)
    window_size = ngram_size + max_offset
    anchors = winnow(words, ngram_size, window_size)
    word_list = " ".join(batch).split()
    starts, anchor_by_window = [], {}
    for anchor_hash, position, span_start, span_stop in zip(
        anchors.hashes, anchors.at, anchors.first, anchors.stop
    ):
        for start in range(span_start, span_stop - window_size + 1):
            starts.append(start)
            anchor = anchor_hash, position - start
            assert 0 <= position - start <= max_offset
            assert (
                anchor_by_window.setdefault(
                    tuple(word_list[start : start + window_size]), anchor
                )
                == anchor
            )
    assert starts == words.windows(window_size)[0].tolist()
