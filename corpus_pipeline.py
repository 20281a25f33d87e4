"""The corpus pipeline: from raw documents to clean, deduplicated and decontaminated token ids."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("sentencepiece", stages.encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results as Parquet."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
