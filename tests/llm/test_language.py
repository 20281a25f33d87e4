from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm.frequencies import estimate_document_frequencies
from farehouse.llm.language import fit_language_model, identify_language
from tests.llm.support import EDGE_CASE_TEXTS, collect_in_order

# Synthetic languages defined by their syllables. The first is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("two", "ba be bi da de di".split()),
    ("two", "ба бе би да де ди".split()),
    ("one", "ko ku so su to tu ba".split()),
]


def generate_language_text(syllables, seed, n_words=60):
    rng = Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_language_text(syllables, seed))
        for lang, syllables in LANGUAGE_SYLLABLES
        for seed in range(80)
    ]
    rows += [rows[0]] * 200 + [(None, "zzz qqq"), ("none", None), ("none", "123")]
    return spark.createDataFrame(rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_examples=50)


def test_identifies_each_script_and_rejects_unknown_language(documents, model):
    known_texts = [
        generate_language_text(syllables, "new", 300).upper()
        for _, syllables in LANGUAGE_SYLLABLES
    ]
    digit_prefixed_text = "1 " * 700_000 + generate_language_text(
        LANGUAGE_SYLLABLES[2][1], "long", 200_000
    )
    unknown_text = generate_language_text("wry fjp ba ghl".split(), 0)
    docs = documents(
        [*known_texts, digit_prefixed_text, unknown_text],
        clashing=["score", "lang_pred"],
    )
    *known_rows, unknown_row = collect_in_order(identify_language(docs, model))
    assert [row["lang_pred"] for row in known_rows] == ["two", "two", "one", "one"]
    assert all(0.9 < row["score"] <= 1 and not row["rejected"] for row in known_rows)
    assert unknown_row["rejected"] and unknown_row["lang_pred"] in ("one", "two")


def test_only_texts_without_letters_are_undetermined(documents, model):
    for row in collect_in_order(identify_language(documents(EDGE_CASE_TEXTS), model)):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (("one", "two") if has_letter else ("und",))
        assert 0 <= row["score"] <= has_letter and row["rejected"]


def test_model_is_independent_of_row_order_and_duplicates(labelled, model):
    refitted_model = fit_language_model(
        labelled.distinct().repartition(3), max_examples=50
    )
    assert refitted_model.languages == model.languages
    assert np.array_equal(refitted_model.centroids, model.centroids)
    assert refitted_model.radii == model.radii


def test_idf_and_radii_account_for_texts_outside_training_sample(labelled, model):
    small_sample_model = fit_language_model(
        labelled, max_examples=4, centroids=1, coverage=0.75
    )
    assert np.array_equal(small_sample_model.idf, model.idf)
    predictions_df = identify_language(
        labelled.filter("lang = 'one'"), small_sample_model
    )
    # Expect 25% of the 80 texts, minus the training examples, which are closer to the centroid than unseen texts.
    assert 15 <= predictions_df.filter("rejected").count() <= 20


def test_estimated_document_frequencies_approximate_exact_counts(spark):
    def extract_divisibility_features(text):
        return np.array(
            [exponent for exponent in range(4) if int(text) % 10**exponent == 0]
        )

    text_expr = "IF(id % 3 = 0, IF(id = 0, NULL, '1'), string(id DIV 3 + 1)) AS text"
    docs = spark.range(0, 30_000, 1, 5).selectExpr(text_expr)
    frequencies, n_texts = estimate_document_frequencies(
        docs, extract_divisibility_features, 5
    )
    assert (
        frequencies == pytest.approx([10_000, 1000, 100, 10, 0], rel=0.25)
        and n_texts == frequencies[0]
    )
    frequencies, n_texts = estimate_document_frequencies(
        docs.limit(0), extract_divisibility_features, 5
    )
    assert not frequencies.any() and n_texts == 0


def test_model_without_training_examples_predicts_undetermined(documents, labelled):
    model = fit_language_model(labelled.withColumn("lang", F.lit(None)))
    (row,) = collect_in_order(identify_language(documents(["some words"]), model))
    assert (row["lang_pred"], row["score"]) == ("und", 0)
