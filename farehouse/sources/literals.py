"""Small DataFrames built from in-memory records, such as a job's run report."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame with the DDL ``schema``, without Python workers. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [record.get(name) for record in records] for name in struct_type.names
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
