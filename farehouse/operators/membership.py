"""Semi and anti joins that avoid shuffling all of a large table.

Small key sets are broadcast. For large ones, a size-bounded Bloom filter is broadcast instead, and
the rows that pass it go through an exact join. ``key_count`` is the number of rows in ``keys``; it
affects only the join strategy, never the result. Matching is null-safe and uses all key columns.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join

MAX_BROADCAST_ROWS = 2**20
KEYS_PER_WORD = 6


def can_broadcast(key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast limit."""
    return key_count <= MAX_BROADCAST_ROWS


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Apply a 'semi' or 'anti' join, shuffling ``df`` only if ``keys`` is too large to broadcast."""
    return lookup_join(
        df,
        F.broadcast(keys) if can_broadcast(key_count) else keys.distinct(),
        keys.columns,
        how,
    )


def semi_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows that have a match in ``keys``."""
    candidates_df = (
        df
        if can_broadcast(key_count)
        else _bloom_filter_join(df, keys, key_count, "semi")
    )
    return filter_by_keys(candidates_df, keys, key_count, "semi")


def anti_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows with no match in ``keys``. Scans ``df`` twice if the keys can't be broadcast."""
    if can_broadcast(key_count):
        return filter_by_keys(df, keys, key_count, "anti")
    candidates_df = _bloom_filter_join(df, keys, key_count, "semi")
    return _bloom_filter_join(df, keys, key_count, "anti").union(
        filter_by_keys(candidates_df, keys, key_count, "anti")
    )


def _bloom_filter_join(
    df: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Join against a blocked Bloom filter in which each key sets four bits of one 64-bit word."""
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
    )
    word_index = F.pmod(
        key_hash, F.lit(min(key_count // KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS))
    )
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, how)
