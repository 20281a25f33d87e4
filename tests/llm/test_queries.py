"""End-to-end tests for the queries and the corpus pipeline."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farehouse.llm import queries
from farehouse.llm.cli import main
from farehouse.llm.quality import fit_quality_model, score_quality
from tests.llm.support import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    encode_with_reference,
    collect_in_order,
    generate_text,
    run_reference_sql,
)
from tests.support.compare import assert_tables_equal, rows

TABLES = "documents", "benchmark", "labels", "pages"


@pytest.fixture(scope="module")
def sample(small):
    return pq.read_table(f"{small}/documents.parquet").sort_by("doc_id").to_pandas()


@pytest.fixture
def corpus(small, tmp_path):
    """Return a function that writes rows to a source directory, leaving omitted tables empty."""

    def write_tables(**rows_by_table):
        for name in TABLES:
            schema = pq.read_schema(f"{small}/{name}.parquet")
            table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "repeated_substrings",
        "url_verdicts",
        "near_duplicate_components",
    ],
)
def test_job_matches_reference_sql(spark, small, name):
    assert_tables_equal(
        queries.JOBS[name](spark, small), run_reference_sql(small, name)
    )


@pytest.mark.parametrize("job", queries.JOBS.values())
def test_job_returns_no_rows_for_empty_tables(spark, corpus, job):
    assert job(spark, corpus()).toArrow().num_rows == 0


def test_token_jobs_match_reference_tokenizers(spark, small, sample):
    piece_ids = encode_with_reference(SENTENCEPIECE_MODEL, sample.text)
    assert rows(queries.piece_round_trip(spark, small)) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in zip(sample.doc_id, piece_ids)
    ]
    assert rows(queries.document_token_counts(spark, small)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in zip(sample.doc_id, sample.text, piece_ids)
    ]
    ids_with_eos = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference(BYTE_TOKENIZER, sample.text)
    ]
    offsets = np.cumsum([0, *map(len, ids_with_eos)])
    expected = list(
        zip(
            sample.doc_id,
            offsets,
            map(len, ids_with_eos),
            map(zlib.crc32, ids_with_eos),
        )
    )
    assert rows(queries.packed_token_ids(spark, small)) == expected


def test_job_parameters_are_exposed_as_cli_options(spark, small, tmp_path):
    output_path = str(tmp_path / "counts")
    main(
        [
            "document_token_counts",
            "--source",
            small,
            "--output",
            output_path,
            "--limit",
            "0",
        ],
        spark,
    )
    assert rows(spark.read.parquet(output_path).select("over_limit").distinct()) == [
        (True,)
    ]


def test_language_accuracy_on_held_out_documents(spark, small, sample):
    predictions = queries.document_languages(spark, small).toPandas().merge(sample)
    folds = [zlib.crc32(str(doc_id).encode()) % 3 for doc_id in predictions.doc_id]
    assert predictions.held_out.tolist() == [fold == 1 for fold in folds]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert held_out.rejected.mean() < 0.05


def test_quality_accuracy_on_held_out_documents(spark, small):
    docs, labels_df = (
        queries.read_table(spark, small, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels_df.where("doc_id % 2 = 0"))
    )
    held_out = (
        scored_df.join(labels_df, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .toPandas()
    )
    keep_rate_by_label = held_out.groupby("quality").kept.mean()
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.15


def test_detects_all_license_notices_in_sample(spark, small, sample):
    results = queries.document_licenses(spark, small).toPandas().merge(sample)
    assert results.license.notna().equals(
        results.text.str.contains("[Ll]icense|rights reserved")
    )


def test_components_include_link_count_per_document(spark, corpus):
    words = generate_text("chain", 120).split()
    texts = [
        *(" ".join(words[start : start + 100]) for start in (0, 0, 9, 18)),
        "alone",
        None,
    ]
    source_dir = corpus(
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    components_df = queries.near_duplicate_components(spark, source_dir)
    expected = [(0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0), (5, 5, 0)]
    assert rows(components_df, "doc_id", "component_id", "n_links") == expected


def test_pipeline_applies_stages_in_sequence(spark, corpus):
    passage = generate_text("passage", 60)
    question = generate_text("question", 12)
    clean_texts = [generate_text(seed, 100 + seed) for seed in range(30)]
    # Synthetic low-quality texts, duplicates, a repeated passage and a leaked benchmark question.
    dirty_texts = [
        *[text.replace(" ", " | ") for text in clean_texts[:2]],
        *[None, "too short", clean_texts[0], f"{clean_texts[1]} more"],
        *[
            f"{generate_text(40, 80)}\n{passage}",
            f"{passage}\n{generate_text(41, 80)}",
            passage,
        ],
        f"{generate_text(42, 80)} {question}",
    ]
    source_dir = corpus(
        documents=[
            {"doc_id": n, "text": text}
            for n, text in enumerate(clean_texts + dirty_texts)
        ],
        labels=[{"doc_id": n, "quality": int(n < 30)} for n in range(31)],
        benchmark=[{"item_id": 1, "text": question}],
    )
    expected_docs = [
        *enumerate(clean_texts),
        (36, generate_text(40, 80)),
        (37, generate_text(41, 80)),
    ]
    expected = [
        (doc_id, len(text) if doc_id >= 30 else None, ids, True)
        for (doc_id, text), ids in zip(
            expected_docs,
            encode_with_reference(SENTENCEPIECE_MODEL, dict(expected_docs).values()),
        )
    ]
    result_df = corpus_pipeline.run(spark, source_dir)
    assert rows(result_df, "doc_id", "n_chars", "piece_ids", "round_trip") == expected


def test_pipeline_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).count() == 0


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("quality_rules", 3),
        ("near_duplicates", 18),
        ("substring_dedup", 18),
        ("decontamination", 18),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(
    spark, corpus, documents, name, survivors
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("twice", 50),
        generate_text("twice", 50),
        generate_text("long", 100_000),
    ]
    conflicting_columns = [
        "kept",
        "n_words",
        "contaminated",
        "n_repeated",
        "component_id",
    ]
    docs = documents(texts, [None, 1] * 10, conflicting_columns)
    source_dir = corpus(benchmark=[{"item_id": 1, "text": "x"}])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, source_dir)
    assert result_df.dtypes == docs.dtypes
    output_rows = collect_in_order(result_df)
    input_rows = collect_in_order(docs)
    assert len(output_rows) == survivors and all(
        row == input_rows[row["row"]] for row in output_rows
    )
