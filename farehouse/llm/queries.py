"""Jobs that apply each operator to a full source table and return a compact result per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.contamination import find_contamination
from farehouse.llm.language import fit_language_model, identify_language
from farehouse.llm.licenses import scan_licenses
from farehouse.llm.pieces import encode_and_verify
from farehouse.llm.quality import fit_quality_model, score_quality
from farehouse.llm.repeats import remove_repeats
from farehouse.llm.similarity import find_near_duplicate_groups
from farehouse.llm.token_counts import count_tokens
from farehouse.llm.token_files import read_token_files, write_token_files
from farehouse.llm.urls import filter_urls
from farehouse.sources.literals import create_literal_df
from farehouse.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def benchmark_contamination(
    spark: SparkSession, source: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matching item IDs."""
    docs = read_table(spark, source, "documents")
    contamination_df = find_contamination(
        docs, read_table(spark, source, "benchmark"), window
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(
    spark: SparkSession, source: str, min_words: int = 35
) -> DataFrame:
    """Remove all long repeated passages from the documents and hash the remaining words."""
    deduplicated_df = remove_repeats(read_table(spark, source, "documents"), min_words)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        F.col("n_repeated").alias("n_removed"),
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, source: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return encode_and_verify(docs, model).select(
        "doc_id", "n_tokens", "piece_ids", "round_trip"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES]
    rules = create_literal_df(
        spark, records, "verdict STRING, host STRING, path STRING"
    )
    verdicts_df = filter_urls(read_table(spark, source, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses whose text or notice appears in each document."""
    licenses_df = scan_licenses(read_table(spark, source, "documents"))
    return licenses_df.select("doc_id", "license", "family", "dice", "licenses")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_token_counts(
    spark: SparkSession, source: str, tokenizer: str = PIECE_MODEL, limit: int = 4096
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context length ``limit``."""
    return count_tokens(read_table(spark, source, "documents"), tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicate_components(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity and count their edges."""
    docs = read_table(spark, source, "documents")
    components_df = find_near_duplicate_groups(docs, threshold, with_links=True)
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Mark each document as kept or rejected using a quality model calibrated on labeled data."""
    docs = read_table(spark, source, "documents")
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_table(spark, source, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "path_length")


def packed_token_ids(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as bit-packed token IDs, then read them back and compute checksums."""
    folder = folder or new_scratch_path(spark)
    write_token_files(read_table(spark, source, "documents"), folder, tokenizer, end_id)
    return read_token_files(spark, folder, as_bytes=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        document_licenses,
        document_languages,
        quality_verdicts,
        near_duplicate_components,
        repeated_substrings,
        benchmark_contamination,
        document_token_counts,
        piece_round_trip,
        packed_token_ids,
    )
}
