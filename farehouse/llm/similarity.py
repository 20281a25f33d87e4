"""Exact Jaccard similarity join on word n-grams, based on PPJoin+ (Xiao, Wang, Lin and Yu, 2008).

Each text's shingles are sorted in a global order, rarest first. Similar texts must share a shingle
in their prefixes, so only the prefixes are joined. Candidate pairs are pruned by length, positional
and suffix filters, and each remaining pair is verified once. A link is a pair that meets the
similarity threshold.

Shingles unique to one text sort first and can never match, so they are counted and then dropped.
A text is represented by its set ``size`` and the sorted ``tokens`` of its shared shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    list_lengths,
    segment_sums,
)
from farehouse.llm.groups import (
    aggregate_distinct_texts,
    find_duplicate_keys,
    salted_join,
    get_shuffle_partitions,
    text_digest,
    join_text_results,
)
from farehouse.llm.steps import store, materialize_result
from farehouse.llm.tasks import (
    Columns,
    map_slices,
    temp_column_name,
    with_computed_columns,
)
from farehouse.llm.words import CASELESS, Words
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.graph import connected_components
from farehouse.sources.literals import create_literal_df

# Texts that share a prefix token are compared in tiles of roughly this many texts per side.
TILE_SIDE = 512
SUFFIX_PIVOTS = 7
# Hub sampling stops at the round limit, after enough rounds that merge no groups, or once the
# remaining candidates per entry are within budget. These settings do not affect the result.
HUB_SAMPLING_ROUNDS = 8
MAX_IDLE_ROUNDS = 2
CANDIDATES_PER_ENTRY = 64
# Link counting hash-partitions each group into strips of at most roughly this many texts or
# shingles, compared in blocks of tokens. These limits bound memory and do not affect the result.
STRIP_TEXTS = 2048
STRIP_SHINGLES = 1_000_000
BLOCK_TOKENS = 1024

PAIR_KEY = ["text_no", "other"]
TILE_KEY = ["group", "low", "high"]


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    with_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the connected component.

    Each document is a set of distinct ``shingle_size``-word shingles, with A-Z lowercased; a
    shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``, using exact arithmetic. Texts are never truncated. ``with_links`` also adds
    ``n_links``, at the cost described in ``count_links``.

    Null, empty and blank texts have no links, even to exact duplicates. Every row is a document,
    even with a duplicate or null id; ``component_id`` is null only if all ids in the group are.
    Empty input gives empty output. Existing columns with the same names are overwritten.
    """
    groups = _compute_groups(docs, threshold, shingle_size, with_links).drop("is_first")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return join_text_results(docs, groups).withColumn("component_id", component_id)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving the input columns.

    Keeps the row with the lowest ``doc_id``, nulls last. Ties are broken by the lowest SHA-256 of
    the text, then arbitrarily. Rows with no words are always kept.
    """
    key = temp_column_name()
    canonical_keys = (
        _compute_groups(docs, threshold, shingle_size)
        .filter("is_first")
        .select(F.col("digest").alias(key))
    )
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.filter(has_words).withColumn(key, text_digest())
    deduped = get_first_per_key(keyed, [key], [F.asc_nulls_last("doc_id")]).join(
        canonical_keys, key, "semi"
    )
    return deduped.drop(key).union(docs.filter(~has_words))


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a document-to-digest mapping.

    Each pair has ``digest`` (the lower of the two), ``other_digest`` and ``similarity``. The
    mapping has ``doc_id`` and ``digest``. Edge cases are handled as in
    ``find_near_duplicate_groups``. Prefer that function when groups can be large: the number of
    pairs is quadratic in group size, and it avoids enumerating them.
    """

    def build_pairs() -> DataFrame:
        texts = _count_shingles_by_text(docs, shingle_size)
        links = _PrefixJoin(texts, shingle_size, threshold).links()
        left_digests = texts.select("text_no", F.col("digest").alias("ours"))
        right_digests = texts.select(
            F.col("text_no").alias("other"), F.col("digest").alias("theirs")
        )
        return (
            links.join(left_digests, "text_no")
            .join(right_digests, "other")
            .select(
                F.least("ours", "theirs").alias("digest"),
                F.greatest("ours", "theirs").alias("other_digest"),
                "similarity",
            )
        )

    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    return materialize_result(docs.sparkSession, build_pairs), doc_digests


def count_links(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Add or overwrite ``n_links``, the number of other rows similar to each row.

    Exact duplicates are counted without being paired. Edge cases are handled as in
    ``find_near_duplicate_groups``, so a text with no words gets 0. Distinct texts in a group are
    compared pairwise, so the cost is quadratic in group size, but pairs are not emitted as rows.
    """
    groups = _compute_groups(docs, threshold, shingle_size, with_links=True)
    return join_text_results(docs, groups.select("digest", "copies", "n_links"))


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the size of each set."""
    words = Words(texts, CASELESS)
    counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = words.hash_runs(
        starts, starts + np.repeat(np.minimum(words.counts, length), counts)
    )
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = np.diff(hashes, prepend=0) != 0
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], segment_sums(is_new, offsets)


def _count_shingles_by_text(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Materialize each distinct ``text`` with its lowest ``doc_id`` and shingle set ``size``."""
    texts = aggregate_distinct_texts(
        docs.select(text_digest().alias("digest"), "doc_id", "text"),
        F.min("doc_id").alias("doc_id"),
        F.first("text").alias("text"),
    )
    return store(
        with_computed_columns(
            texts,
            lambda batch: {"size": shingle_sets(batch, shingle_size)[1]},
            "size BIGINT",
        )
    )


def _compute_groups(
    docs: DataFrame, threshold: float, shingle_size: int, with_links: bool = False
) -> DataFrame:
    """Compute ``n_shingles``, ``component_id``, ``is_first`` and optional ``n_links`` per text."""

    def build_groups() -> DataFrame:
        texts = _count_shingles_by_text(docs, shingle_size)
        prefix_join = _PrefixJoin(texts, shingle_size, threshold)
        grouped = store(_with_groups(texts.drop("text"), prefix_join.components()))
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        canonical = store(
            grouped.groupBy("group").agg(
                F.count("*").alias("texts"), F.min(sort_key).alias("first")
            )
        )
        group_sizes = canonical.select("group", "texts")
        labelled = salted_join(grouped, canonical, group_sizes, spread_by="text_no")
        output_cols = (
            "digest",
            "copies",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("digest") == F.col("first.digest")).alias("is_first"),
        )
        if not with_links:
            return labelled.select(*output_cols)
        n_exact_duplicates = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
        n_links = (n_exact_duplicates + F.zeroifnull("partners")).alias("n_links")
        return labelled.join(prefix_join.partners(grouped), "text_no", "left").select(
            *output_cols, n_links
        )

    return materialize_result(docs.sparkSession, build_groups)


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's connected component as ``group``, defaulting to ``text_no`` if unlinked."""
    labelled = df.join(components.toDF("text_no", "group"), "text_no", "left")
    return labelled.withColumn("group", F.coalesce("group", "text_no"))


class _PrefixJoin:
    """Prefix-filtered similarity self-join.

    Holds the materialized ``records`` of texts with enough shared shingles to have a link, and
    their ``prefixes``.
    """

    def __init__(self, texts: DataFrame, shingle_size: int, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity threshold must lie in (0, 1], not at {threshold}"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.records = store(self._ordered_records(texts, shingle_size))
        # ``remaining`` is the number of tokens left in the text, including the current one.
        prefix_length = F.size("tokens") - self._least_overlap(F.col("size")) + 1
        self.prefixes = self.records.select(
            "text_no",
            "size",
            "commonness",
            F.size("tokens").alias("shared"),
            F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
                "place", "token"
            ),
        ).withColumn("remaining", F.col("shared") - F.col("place"))

    def links(self) -> DataFrame:
        """Return all pairs that meet the threshold, with their ``similarity``."""
        singletons = self.prefixes.withColumn("group", F.col("text_no"))
        return self.verified(store(self.pairs_across(self.contested(singletons))))

    def components(self) -> DataFrame:
        """Find connected components without enumerating every link within a group.

        Each text is first compared with the hub of each of its prefix tokens: the text with the
        highest ``commonness``. This merges near duplicates in linear time. While too many
        candidates remain, hubs are resampled from outside each token's largest group. A final pass
        verifies all remaining cross-group candidates, so the components are exact.
        """
        groups = seen_pairs = create_literal_df(
            self.records.sparkSession, [], "text_no BIGINT, other BIGINT"
        )

        def verify_and_merge(candidates: DataFrame) -> bool:
            """Verify unseen pairs, merge linked groups and return whether any were merged."""
            nonlocal groups, seen_pairs
            new_pairs = store(candidates.join(seen_pairs, PAIR_KEY, "anti"))
            seen_pairs = seen_pairs.union(new_pairs.select(PAIR_KEY))
            links = store(self.verified(new_pairs).select(PAIR_KEY))
            if links.isEmpty():
                return False
            groups = connected_components(groups.union(links))
            return True

        entries, rank, idle_rounds = self.prefixes, F.col("commonness"), 0
        for round_index in range(HUB_SAMPLING_ROUNDS):
            idle_rounds += not verify_and_merge(self._pairs_with_hubs(entries, rank))
            entries = self.contested(_with_groups(self.prefixes, groups))
            n_candidates = F.sum(F.when(F.col("is_outsider"), F.col("texts")))
            over_budget = entries.select(
                n_candidates > CANDIDATES_PER_ENTRY * F.count("*")
            ).first()[0]
            if not over_budget or idle_rounds == MAX_IDLE_ROUNDS:
                break
            rank = F.when(
                F.col("is_outsider"), F.xxhash64(F.lit(round_index), "text_no")
            )
        verify_and_merge(self.pairs_across(entries))
        return groups

    def partners(self, grouped: DataFrame) -> DataFrame:
        """Count ``partners``, the similar rows with a different text, for each linked ``text_no``.

        Links never cross groups, so each ``group`` is hash-partitioned into strips. Each pair of
        strips, including self-pairs, forms a tile that is compared in one batch and emits only a
        count per text.
        """
        n_strips = F.ceil(
            F.greatest(F.count("*") / STRIP_TEXTS, F.sum("size") / STRIP_SHINGLES)
        )
        groups = store(
            grouped.groupBy("group")
            .agg(F.count("*").alias("texts"), n_strips.alias("strips"))
            .filter(F.col("texts") > 1)
        )
        tiles = (
            salted_join(
                grouped, groups, groups.select("group", "texts"), spread_by="text_no"
            )
            .join(self.records.select("text_no", "tokens"), "text_no")
            .withColumn("strip", F.pmod(F.xxhash64("text_no"), F.col("strips")))
            .withColumn("across", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
            .withColumns(
                {
                    "low": F.least("strip", "across"),
                    "high": F.greatest("strip", "across"),
                }
            )
            .select(*TILE_KEY, "strip", "text_no", "size", "copies", "tokens")
        )
        threshold = self.threshold
        return (
            tiles.repartition(get_shuffle_partitions(tiles), *TILE_KEY)
            .groupBy(TILE_KEY)
            .applyInArrow(
                lambda tile: _count_tile_links(tile, threshold),
                "text_no BIGINT, partners BIGINT",
            )
            .groupBy("text_no")
            .agg(F.sum("partners").alias("partners"))
        )

    def contested(self, prefixes: DataFrame) -> DataFrame:
        """Materialize the prefix entries that could match another ``group`` on the same token.

        Entries outside the token's largest group are flagged ``is_outsider``.
        """
        token_stats = store(
            prefixes.groupBy("token", "group")
            .agg(F.count("*").alias("texts"), F.min("size").alias("smallest"))
            .groupBy("token")
            .agg(
                F.sum("texts").alias("texts"),
                (F.sum("texts") - F.max("texts")).alias("outsiders"),
                F.max_by("group", "texts").alias("largest"),
                F.min("smallest").alias("smallest"),
            )
            .filter(F.col("outsiders") > 0)
        )
        token_counts = prefixes.groupBy("token").count()
        return store(
            salted_join(prefixes, token_stats, token_counts, spread_by="text_no")
            .filter(
                self._suffices(F.col("remaining"), F.col("size") + F.col("smallest"))
            )
            .withColumn("is_outsider", F.col("group") != F.col("largest"))
        )

    def pairs_across(self, entries: DataFrame) -> DataFrame:
        """Generate all cross-group candidate pairs from the entries returned by ``contested``.

        The left side is filtered on ``is_outsider``, so texts in a token's largest group are never
        paired with each other. Long posting lists are split into tiles.
        """

        def assign_tiles(
            df: DataFrame, alias: str, own_col: str, other_col: str
        ) -> DataFrame:
            n_strips = {
                name: F.ceil(F.col(name) / TILE_SIDE) for name in (own_col, other_col)
            }
            return df.select(
                "token",
                F.pmod(F.xxhash64("text_no"), n_strips[own_col]).alias(own_col),
                F.explode(F.sequence(F.lit(0), n_strips[other_col] - 1)).alias(
                    other_col
                ),
                F.struct("text_no", "size", "remaining", "group").alias(alias),
            )

        left = assign_tiles(entries.filter("is_outsider"), "ours", "outsiders", "texts")
        right = assign_tiles(entries, "theirs", "texts", "outsiders")
        joined = left.join(right, ["token", "outsiders", "texts"])
        return self._candidates(
            joined.filter(F.col("ours.group") != F.col("theirs.group"))
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Filter materialized candidates to those meeting the threshold and add ``similarity``."""
        pairs = candidates
        for key, other_key, alias in (
            ("text_no", "other", "ours"),
            ("other", "text_no", "theirs"),
        ):
            tokens = self.records.select(
                F.col("text_no").alias(key), F.col("tokens").alias(alias)
            )
            pairs = salted_join(
                pairs, tokens, candidates.groupBy(key).count(), spread_by=other_key
            )
        verify = partial(_verify_pairs, threshold=self.threshold)
        return map_slices(
            pairs, verify, "text_no BIGINT, other BIGINT, similarity DOUBLE", "ours"
        )

    def _ordered_records(self, texts: DataFrame, shingle_size: int) -> DataFrame:
        n_shingles = texts.select(F.sum("size")).first()[0] or 0
        shared = store(
            find_duplicate_keys(
                texts, "text", partial(shingle_sets, length=shingle_size), n_shingles
            )
        )
        frequencies = store(shared.groupBy("key").count())
        # A token is a shingle hash with a log-scale frequency band (three per doubling) in its top
        # byte, so sorting tokens numerically puts the rarest first.
        band = F.ceil(3 * F.log2("count"))
        token = F.shiftleft(band, 56).bitwiseOR(F.shiftrightunsigned("key", 8))
        return (
            salted_join(shared, frequencies, frequencies, spread_by="text_no")
            .groupBy("text_no")
            .agg(
                F.sort_array(F.collect_list(token)).alias("tokens"),
                F.sum(band).alias("bands"),
            )
            .join(texts.select("text_no", "size"), "text_no")
            .filter(F.size("tokens") >= self._least_overlap(F.col("size")))
            .withColumn("commonness", F.col("bands") / F.col("size"))
            .drop("bands")
        )

    def _pairs_with_hubs(self, entries: DataFrame, rank: Column) -> DataFrame:
        """Generate candidates by pairing each entry with its token's hub (highest ``rank``)."""
        entry = F.struct(rank.alias("rank"), "text_no", "size", "remaining")
        hubs = store(
            entries.groupBy("token")
            .agg(F.count("*").alias("texts"), F.max(entry).alias("theirs"))
            .filter(F.col("texts") > 1)
        )
        left = entries.select("token", "text_no", entry.alias("ours"))
        joined = salted_join(
            left, hubs, hubs.select("token", "texts"), spread_by="text_no"
        )
        return self._candidates(
            joined.filter(F.col("ours.text_no") != F.col("theirs.text_no"))
        )

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Apply the length and positional filters to pairs joined on a token, then deduplicate."""
        text_ids, sizes, remaining = (
            (F.col(f"ours.{field}"), F.col(f"theirs.{field}"))
            for field in ("text_no", "size", "remaining")
        )
        return (
            joined.filter(F.least(*sizes) >= self._least_overlap(F.greatest(*sizes)))
            .filter(self._suffices(F.least(*remaining), sizes[0] + sizes[1]))
            .select(
                F.least(*text_ids).alias("text_no"),
                F.greatest(*text_ids).alias("other"),
                (sizes[0] + sizes[1]).alias("sizes"),
            )
            .distinct()
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return F.ceil(size * self.threshold.numerator / self.threshold.denominator)

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets of this combined size."""
        ratio = self.threshold / (1 + self.threshold)
        return (
            overlap.cast("bigint") * ratio.denominator >= total_size * ratio.numerator
        )


def _verify_pairs(pairs: pa.RecordBatch, threshold: Fraction) -> Columns:
    ratio = threshold / (1 + threshold)
    sizes = pairs["sizes"].to_numpy()
    min_overlaps = -(-sizes * ratio.numerator // ratio.denominator)
    left_sets, right_sets = (
        np.split(
            tokens.flatten().to_numpy(), sizes_to_offsets(list_lengths(tokens))[1:-1]
        )
        for tokens in (pairs["ours"], pairs["theirs"])
    )
    overlaps = np.zeros(len(pairs), np.int64)
    for i, (left, right) in enumerate(zip(left_sets, right_sets)):
        if suffix_overlap_bound(left, right) >= min_overlaps[i]:
            overlaps[i] = len(np.intersect1d(left, right, assume_unique=True))
    is_match = overlaps >= min_overlaps
    return {
        "text_no": pairs["text_no"].filter(is_match),
        "other": pairs["other"].filter(is_match),
        "similarity": (overlaps / (sizes - overlaps))[is_match],
    }


def _count_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each text in a tile, sum the ``copies`` of similar texts in the opposite strip."""
    ratio = threshold / (1 + threshold)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    strips, sizes, copies = (
        tile[name].to_numpy() for name in ("strip", "size", "copies")
    )
    is_left = strips == low
    is_right = strips == high
    tokens = tile["tokens"].combine_chunks()
    min_overlaps = -(
        -np.add.outer(sizes[is_left], sizes[is_right])
        * ratio.numerator
        // ratio.denominator
    )
    is_match = (
        _count_overlaps(tokens.filter(is_left), tokens.filter(is_right)) >= min_overlaps
    )
    if low == high:
        np.fill_diagonal(is_match, False)
    n_links = np.zeros(len(tile), np.int64)
    n_links[is_left], n_links[is_right] = (
        is_match @ copies[is_right],
        copies[is_left] @ is_match,
    )
    return pa.table({"text_no": tile["text_no"], "partners": n_links})


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying binary indicator matrices."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())

    def iter_blocks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        tokens = sets.flatten().to_numpy()
        indices = np.flatnonzero(np.isin(tokens, common))
        indices = indices[np.argsort(tokens[indices])]
        rows = np.repeat(np.arange(len(sets)), list_lengths(sets))[indices]
        columns = np.searchsorted(common, tokens[indices])
        for start in range(0, len(common), BLOCK_TOKENS):
            block_slice = slice(
                *np.searchsorted(columns, [start, start + BLOCK_TOKENS])
            )
            block = np.zeros(
                (len(sets), min(BLOCK_TOKENS, len(common) - start)), np.float32
            )
            block[rows[block_slice], columns[block_slice] - start] = 1
            yield block

    overlaps = np.zeros((len(left), len(right)), np.int32)
    for left_block, right_block in zip(iter_blocks(left), iter_blocks(right)):
        overlaps += (left_block @ right_block.T).astype(np.int32)
    return overlaps


def suffix_overlap_bound(suffix: np.ndarray, other: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted suffixes, using binary search.

    Both are partitioned at the same pivots; each partition's overlap is capped by its shorter side.
    """
    bounds = np.arange(SUFFIX_PIVOTS + 2) * len(suffix) // (SUFFIX_PIVOTS + 1)
    other_bounds = np.append(np.searchsorted(other, suffix[bounds[:-1]]), len(other))
    return int(np.minimum(np.diff(bounds), np.diff(other_bounds)).sum())
