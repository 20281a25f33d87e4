import pytest
from pyspark.sql import functions as F

from farehouse.sources.literals import create_literal_df

# Column names the operators use internally. Input documents may have columns with the same names.
INTERNAL_COLUMN_NAMES = (
    "digest",
    "copies",
    "text_no",
    "key",
    "size",
    "count",
    "group",
    "odd.name",
)


@pytest.fixture
def documents(spark):
    """Provide a factory for documents indexed by ``row``, with columns to test name collisions."""

    def make_documents(texts, ids=None, clashing=()):
        ids = range(len(texts)) if ids is None else ids
        records = [
            {"row": index, "doc_id": doc_id, "text": text}
            for index, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
        ]
        docs = create_literal_df(spark, records, "row INT, doc_id BIGINT, text STRING")
        return docs.withColumns(
            {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *clashing)}
        )

    return make_documents


@pytest.fixture
def odd_ids():
    """Provide a function that generates ``count`` IDs, including nulls and duplicates."""
    return lambda count: [None if i % 7 == 3 else i - i % 5 // 4 for i in range(count)]
