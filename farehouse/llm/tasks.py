"""Helpers for running vectorized text processing in Spark tasks, in slices of about 1 MB.

Peak memory is tens of times the slice size or the longest text, whichever is larger, regardless
of the partition size or Spark's Arrow batch size.
"""

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources.files import Folder
from farehouse.sources.scratch import new_app_scoped_path

SLICE_SIZE = 1 << 20

# Maps column names to equal-length Arrow arrays, NumPy arrays or lists. Missing columns are null.
Columns = Mapping[str, object]


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: str | Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying a vectorized, row-wise ``func`` to ``input_cols``.

    Only the input columns (default: ``text``) are sent to Python. The first determines slice sizes.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in compute_slices(batch.field(0)):
                yield _to_record_batch(
                    func(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()

    ship_library(df)
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    udf = F.arrow_udf(compute_batches, spark_schema).asNondeterministic()
    return with_struct_fields(
        df, udf(F.struct(*input_cols or ["text"])), spark_schema.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Map each slice of ``df``, sized by the column ``by``, to any number of output rows."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, by)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of output batches matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    ship_library(df)
    return df.mapInArrow(compute_partition, spark_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_SIZE`` bytes or elements in column ``by``."""
    return (
        batch[row_slice] for batch in batches for row_slice in compute_slices(batch[by])
    )


def compute_slices(values: pa.Array) -> list[slice]:
    """Return slices of a string or list array with about ``SLICE_SIZE`` bytes or elements each."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SLICE_SIZE, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(values)])]


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path for use inside a task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid4().hex}"


def ship_library(df: DataFrame) -> None:
    """Make this package importable on the executors of the application that ``df`` belongs to."""
    spark = df.sparkSession
    package = Path(__file__).parents[1]
    shipped = _shipped_packages(spark.sparkContext)
    # If the package is not a directory, it was already submitted as an archive.
    if package in shipped or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = new_app_scoped_path(spark)
    filename = f"{package.name}-{uuid4().hex}.zip"
    Folder(spark, folder).create(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{filename}")
    shipped.add(package)


@cache
def _shipped_packages(context: SparkContext) -> set[Path]:
    return set()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    arrays = [pa.array(columns.get(field.name, nulls), field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)
