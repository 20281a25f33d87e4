"""Skew-tolerant grouping and joins: one text, passage or shingle may be a third of the corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import to_list_array, duplicated, mix64
from farehouse.llm.steps import store
from farehouse.llm.tasks import (
    Columns,
    map_slices,
    temp_column_name,
    with_struct_fields,
)

KEYS_PER_BUCKET = 1_000_000
# Maximum rows in the digest bit filter. At two longs per row, the broadcast is at most 32 MB.
SIEVE_WORDS = 1 << 21
_WITNESS = -1


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_digest(text_col: str = "text") -> Column:
    """Return a text's SHA-256, treating null as empty. Use as a key when IDs are unreliable."""
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))


def aggregate_distinct_texts(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per ``digest`` with ``copies``, ``agg_exprs`` and a surrogate ``text_no``.

    ``text_no`` is only stable once the result is materialized.
    """
    texts = df.groupBy("digest").agg(F.count("*").alias("copies"), *agg_exprs)
    return texts.withColumn("text_no", F.monotonically_increasing_id())


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join per-text ``results``, which must have ``digest`` and ``copies``, onto ``docs``."""
    join_key = temp_column_name()
    result_col = temp_column_name()
    field_names = results.drop("digest", "copies").columns
    joined = salted_join(
        docs.withColumn(join_key, text_digest()),
        results.select(
            F.col("digest").alias(join_key), F.struct(*field_names).alias(result_col)
        ),
        results.select(F.col("digest").alias(join_key), "copies"),
        how="left",
    )
    return with_struct_fields(joined, F.col(result_col), field_names).drop(
        join_key, result_col
    )


def split_by_digest_filter(
    docs: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for a ``digest`` in ``texts`` and definite non-matches.

    A broadcast bit filter splits them without a shuffle, so only the candidates need to be joined.
    The filter has a fixed size, so its false positive rate grows with the number of texts.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()
    hash_col = temp_column_name()
    word_index = F.pmod(F.shiftright(hash_col, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, CAST({hash_col} & 63 AS INT))")
    hashes = texts.select(F.xxhash64("digest").alias(hash_col))
    bit_filter = store(
        hashes.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    hashed_docs = docs.withColumn(hash_col, F.xxhash64(text_digest())).withColumn(
        word_col, word_index
    )
    joined = hashed_docs.join(F.broadcast(bit_filter), word_col, "left")
    is_candidate = F.zeroifnull(bits_col).bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(condition).drop(word_col, bits_col, hash_col)
        for condition in (is_candidate, ~is_candidate)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a skewed ``left`` to a ``right`` with few rows per key, salting the hot keys.

    ``key_counts`` holds the join key and its row count in ``left``. A key gets one salt per half
    an average partition of rows, so there are fewer than two hot keys per partition, which bounds
    the broadcast size. Salts are assigned by hashing ``spread_by`` if given, and otherwise by
    source partition ID, which also spreads out exact duplicate rows.
    """
    join_key, count_col = key_counts.columns
    num_salts_col = temp_column_name()
    salt_col = temp_column_name()
    total_rows = key_counts.select(F.sum(count_col)).scalar()
    salt_counts = key_counts.select(
        join_key,
        F.ceil(F.col(count_col) * 2 * get_shuffle_partitions(left) / total_rows).alias(
            num_salts_col
        ),
    )
    hot_keys = F.broadcast(salt_counts.filter(F.col(num_salts_col) > 1))
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    salt_source = F.xxhash64(spread_by) if spread_by else F.spark_partition_id()
    salted = left.join(hot_keys, join_key, "left").withColumn(
        salt_col, F.pmod(salt_source, num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = right.join(hot_keys, join_key, "left").withColumn(salt_col, all_salts)
    return (
        salted.drop(num_salts_col)
        .join(replicated.drop(num_salts_col), [join_key, salt_col], how)
        .drop(salt_col)
    )


def find_duplicate_keys(
    texts: DataFrame,
    column: str,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    total_keys: int,
) -> DataFrame:
    """Return ``text_no`` and ``key`` for every occurrence of a duplicated key.

    ``extract_keys`` maps a slice of ``column`` to 64-bit hashes and the hash count per text. There
    is up to one key per word and most are unique, so they are shuffled as arrays into buckets of up
    to ``KEYS_PER_BUCKET``. Duplicates within a slice are resolved map-side and send a single marker
    (``_WITNESS``) to their bucket, so a bucket receives at most one entry per key per slice.
    """
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * (
        1 + total_keys // (num_partitions * KEYS_PER_BUCKET)
    )

    def assign_buckets(batch: pa.RecordBatch) -> Columns:
        keys, keys_per_text = extract_keys(batch[column])
        text_ids = np.repeat(batch["text_no"].to_numpy(), keys_per_text)
        is_local_duplicate = duplicated(keys, first_too=True)
        marker_keys = np.unique(keys[is_local_duplicate])
        keys = np.append(keys, marker_keys)
        text_ids = np.append(text_ids, np.full(len(marker_keys), _WITNESS))
        bucket_ids = keys % num_buckets
        # Route known duplicates to a separate range of pass-through buckets.
        duplicate_indices = np.flatnonzero(is_local_duplicate)
        bucket_ids[duplicate_indices] = (
            num_buckets + mix64(text_ids[duplicate_indices].view("u8")) % num_buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
        )
        bucket_ids = bucket_ids[order]
        offsets = np.append(
            np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)
        )
        return {
            "bucket": bucket_ids[offsets[:-1]],
            "owners": to_list_array(offsets, text_ids[order]),
            "keys": to_list_array(offsets, keys[order]),
        }

    def find_bucket_duplicates(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = pa.concat_batches(
            pa.record_batch(
                {"text_no": batch["owners"].flatten(), "key": batch["keys"].flatten()}
            )
            for batch in batches
        )
        if group_key[0].as_py() < num_buckets:
            is_duplicate = duplicated(entries["key"].to_numpy(), first_too=True)
            entries = entries.filter(
                is_duplicate & (entries["text_no"].to_numpy() != _WITNESS)
            )
        yield entries

    bucket_schema = "bucket INT, owners ARRAY<BIGINT>, keys ARRAY<BIGINT>"
    bucketed = map_slices(
        texts.select("text_no", column), assign_buckets, bucket_schema, by=column
    )
    # Partition directly by bucket ID, since hash partitioning so few buckets would cause skew.
    repartitioned = bucketed.repartitionById(num_partitions, "bucket")
    return repartitioned.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "text_no BIGINT, key BIGINT"
    )
