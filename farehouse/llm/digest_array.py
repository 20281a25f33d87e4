"""A large string set stored as sorted 64-bit digests in files that executors memory-map.

All Python workers on a host share one copy through the page cache and load only the pages their
lookups access. The strings are also stored, so hash collisions never cause false matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farehouse.llm.arrays import concat_ranges
from farehouse.llm.tasks import Columns, map_partitions, resolve_filesystem
from farehouse.sources.files import Folder
from farehouse.sources.scratch import new_app_scoped_path

ABSENT = -1
# Per-entry overhead in addition to the key bytes: digest, key offset and value.
ENTRY_BYTES = 13
FILE_BYTES = 64 << 20
# Must match the seed of Spark's xxhash64, which computes the stored digests.
XXHASH_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """A lookup table backed by files distributed to every executor, one per digest range."""

    files: Sequence[str]

    @classmethod
    def build(cls, entries: DataFrame, total_bytes: int) -> "DigestArray":
        """Sort and write entries with a unique string ``key`` and a tinyint ``value``."""
        spark = entries.sparkSession
        output_uri = Folder(spark, new_app_scoped_path(spark)).uri

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            if buffered := list(batches):
                (fs, root), name = (
                    resolve_filesystem(output_uri),
                    f"digests-{uuid4().hex}.arrow",
                )
                fs.create_dir(root)
                with fs.open_output_stream(f"{root}/{name}") as stream:
                    with pa.ipc.new_file(stream, buffered[0].schema) as writer:
                        writer.write(pa.concat_batches(buffered))
                yield {"name": [name]}

        sorted_entries = (
            entries.select(
                F.xxhash64("key").alias("digest"), "key", F.col("value").cast("tinyint")
            )
            .repartitionByRange(max(ceil(total_bytes / FILE_BYTES), 1), "digest")
            .sortWithinPartitions("digest")
        )
        names = [
            row.name
            for row in map_partitions(
                sorted_entries, write_partition, "name STRING"
            ).collect()
        ]
        for name in names:
            spark.sparkContext.addFile(f"{output_uri}/{name}")
        return cls(names)

    def look_up(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or ``ABSENT`` if missing. Call from within a task."""
        encoded = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.array(
            [xxh64_intdigest(key, XXHASH_SEED) for key in encoded], np.uint64
        )
        values = np.full(len(keys), ABSENT, np.int8)
        for name in self.files:
            with pa.memory_map(SparkFiles.get(name)) as file:
                entries = pa.ipc.open_file(file).get_batch(0)
                key_indices, entry_indices = probe(
                    entries, keys, digests.view(np.int64)
                )
                values[key_indices] = entries["value"].to_numpy()[entry_indices]
        return values


def probe(
    entries: pa.RecordBatch, keys: pa.Array, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search digest-sorted ``entries`` and return the matching key and entry indices."""
    entry_digests = entries["digest"].to_numpy()
    in_range = np.flatnonzero(
        (entry_digests[0] <= digests) & (digests <= entry_digests[-1])
    )
    low, high = (
        np.searchsorted(entry_digests, digests[in_range], side)
        for side in ("left", "right")
    )
    key_indices = np.repeat(in_range, high - low)
    entry_indices = concat_ranges(low, high - low)
    is_match = pc.equal(
        keys.take(key_indices), entries["key"].take(entry_indices)
    ).to_numpy(zero_copy_only=False)
    return key_indices[is_match], entry_indices[is_match]
