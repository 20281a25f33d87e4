"""Write a corpus as bit-packed token ids in document order, and read it back.

Each task writes the shards for its range of ids, using file names unique to the task attempt. The
manifest is written last and lists only shards from successful attempts, so executor loss or
speculative execution can leave orphaned files but cannot corrupt the corpus.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from farehouse.llm.arrays import to_list_array
from farehouse.llm.groups import get_shuffle_partitions
from farehouse.llm.shards import ShardReader, ShardWriter
from farehouse.llm.steps import store
from farehouse.llm.tasks import (
    SLICE_SIZE,
    Columns,
    map_partitions,
    resolve_filesystem,
    slice_batches,
)
from farehouse.llm.tokenizing import broadcast_tokenizer
from farehouse.sources.files import Folder

MANIFEST_FILE = "manifest.parquet"
_MANIFEST_SCHEMA = (
    "file STRING, start BIGINT, n_ids BIGINT, n_docs BIGINT, first_doc_id BIGINT"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
    block_ids: int = 1 << 15,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Ids are packed at the minimum bit width for the vocabulary. Returns the manifest, with one row
    per shard: ``file``, ``start`` (the corpus offset of its first token), ``n_ids``, ``n_docs`` and
    ``first_doc_id``. Raises ``FileExistsError`` if the folder already has a manifest.

    Rows are neither truncated nor deduplicated; a null or empty text produces only ``end_id``.
    Null document ids sort last, and ties are broken by text hash. Other columns are ignored. Empty
    input gives an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    if end_id < 0 or block_ids <= 0 or block_ids % 8:
        raise ValueError(
            "end_id must not be negative, and block_ids must be a multiple of 8"
        )
    target = Folder(spark, folder)
    if target.has(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds token files")
    uri = target.uri
    bit_width = max(tokenizer_bc.value.vocabulary_size - 1, end_id, 1).bit_length()

    def write_shard(writer: ShardWriter, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            ids, offsets = tokenizer_bc.value.encode(batch["text"])
            end_offsets = offsets[1:] + np.arange(1, len(offsets))
            writer.add(
                batch["doc_id"], np.insert(ids, offsets[1:], end_id), end_offsets
            )
            if writer.size >= shard_bytes:
                break
        writer.finish()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        remaining = slice_batches(batches)
        for shard_index, first_batch in enumerate(remaining):
            name = f"tokens-{partition_id:07d}-{shard_index:05d}-{uuid4().hex}.bin"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}") as stream:
                writer = ShardWriter(stream, bit_width, block_ids)
                write_shard(writer, chain([first_batch], remaining))
            counts = {"n_ids": [writer.n_ids], "n_docs": [writer.n_docs]}
            yield {
                "file": [name],
                "first_doc_id": first_batch["doc_id"][:1],
                "part": [partition_id],
                **counts,
            }

    # The last key limits skew by letting rows with the same id and text span range partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(get_shuffle_partitions(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = store(
        map_partitions(sorted_docs, write_partition, f"{_MANIFEST_SCHEMA}, part INT")
    )
    _with_start_offsets(shards).write.parquet(f"{folder}/{MANIFEST_FILE}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's shard manifest, as returned by ``write_token_files``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST_FILE}")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (the offset of its first token) and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, folder).uri

    def read_documents(shard: ShardReader, start: int) -> Iterator[Columns]:
        batch_starts = np.flatnonzero(
            np.diff(shard.offsets[1:] // SLICE_SIZE, prepend=-1)
        )
        for first, stop in pairwise([*batch_starts, len(shard.doc_ids)]):
            offsets = shard.offsets[first : stop + 1]
            ids, local_offsets = (
                shard.ids(offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
            if as_bytes:
                tokens = [
                    chunk.tobytes()
                    for chunk in np.split(ids.astype("<u4"), local_offsets[1:-1])
                ]
            else:
                tokens = to_list_array(local_offsets, ids.view(np.int32))
            yield {
                "doc_id": shard.doc_ids[first:stop],
                "start": start + offsets[:-1],
                "ids": tokens,
            }

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from read_documents(ShardReader(file), entry["start"])

    manifest = read_manifest(spark, folder)
    schema = (
        f"doc_id BIGINT, start BIGINT, ids {'BINARY' if as_bytes else 'ARRAY<INT>'}"
    )
    return map_partitions(
        manifest.repartition(get_shuffle_partitions(manifest)), read_shards, schema
    )


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Compute each shard's ``start``. The global window has only one row per shuffle partition."""

    def count_preceding_ids(window: WindowSpec) -> Column:
        return F.sum("n_ids").over(window) - F.col("n_ids")

    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    base_offsets = totals.select(
        "part", count_preceding_ids(Window.orderBy("part")).alias("base")
    )
    start = F.col("base") + count_preceding_ids(
        Window.partitionBy("part").orderBy("file")
    )
    return (
        shards.join(base_offsets, "part")
        .withColumn("start", start)
        .drop("part", "base")
    )
