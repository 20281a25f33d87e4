"""Pipeline stages that turn raw documents into training tokens.

Each stage takes ``(spark, docs, source)``. All but the last preserve the input columns and their
values, even when a name collides with one an operator uses. Null ids and duplicate rows are treated
as ordinary documents, texts are never truncated, and empty input gives empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.contamination import decontaminate
from farehouse.llm.pieces import encode_and_verify
from farehouse.llm.quality import fit_quality_model, score_quality
from farehouse.llm.queries import PIECE_MODEL, read_table
from farehouse.llm.repeats import remove_repeats
from farehouse.llm.similarity import drop_near_duplicates
from farehouse.llm.steps import store
from farehouse.llm.tasks import temp_column_name

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    model = fit_quality_model(docs, read_table(spark, source, "labels"))
    return _apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id in each group and all rows with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove long repeated passages, update ``n_chars`` if present and drop fully removed texts."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_repeated") == 0
        deduped = remove_repeats(df).filter(
            is_unchanged | (F.col("n_repeated") < F.col("n_words"))
        )
        if "n_chars" not in df.columns:
            return deduped
        length = F.length("text").cast(df.schema["n_chars"].dataType)
        return deduped.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )

    return _apply_preserving_columns(docs, deduplicate_passages)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Documents with no words are kept."""
    return decontaminate(docs, read_table(spark, source, "benchmark"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace each text with its SentencePiece ids (none if null) and verify the round trip."""
    return encode_and_verify(docs, PIECE_MODEL)


def run_stages(spark: SparkSession, source: str, stages: Iterable[Stage]) -> DataFrame:
    """Run ``stages`` in order on the source documents, materializing each stage's output."""
    docs = read_table(spark, source, "documents")
    for stage in stages:
        docs = store(stage(spark, docs, source))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and drop any columns it adds.

    Columns other than ``text`` and ``n_chars`` are temporarily renamed to avoid collisions.
    """
    names = [
        name if name in ("text", "n_chars") else temp_column_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*names)).select(*names).toDF(*docs.columns)
