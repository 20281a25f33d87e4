"""URL allowlists and blocklists by host and path, scaling to a hundred million rules.

Each rule is keyed by its concatenated host and path. URLs are matched by looking up their
candidate keys in a ``DigestArray``, which avoids shuffling the pages.
"""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import make_struct
from farehouse.llm.digest_array import ABSENT, ENTRY_BYTES, DigestArray
from farehouse.llm.groups import salted_join
from farehouse.llm.steps import store
from farehouse.llm.tasks import (
    Columns,
    temp_column_name,
    with_computed_columns,
    with_struct_fields,
)

VERDICTS = ("allow", "block")
# Every host with rules is also indexed with this suffix, which cannot occur in a path. For most
# URLs that entry is absent, so no further lookups are needed.
_HAS_RULES_MARKER = "#"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = 4 << 30,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains by path prefix; a null path matches every path. The longest rule takes
    precedence, with ties broken by the longer host. Conflicting duplicates resolve to block. Rules
    without a host or a valid verdict are ignored. Unmatched URLs get the ``default`` verdict.

    The host follows the first ``://`` and is ASCII-lowercased; query and fragment are ignored.
    A null URL, or one without ``://``, has an empty host and path. Each row is evaluated
    independently, regardless of length, and empty input gives empty output. If the index would
    exceed ``max_index_bytes`` of disk per executor, a join is used instead, with the same result.
    The added columns replace any with the same names, and all other columns pass through.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    keyed_rules = store(_build_rule_keys(rules))
    index_bytes, depths, path_lengths = keyed_rules.select(
        F.sum(F.octet_length("key") + F.octet_length("host") + 2 * ENTRY_BYTES + 1),
        F.collect_set(F.size(_host_labels(F.col("host")))),
        F.collect_set(F.length("key") - F.length("host")),
    ).first()
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_case(host), "path": path})
    if (index_bytes or 0) <= max_index_bytes:
        hosts = keyed_rules.select(
            F.concat("host", F.lit(_HAS_RULES_MARKER)), F.lit(0)
        ).distinct()
        index = DigestArray.build(
            keyed_rules.select("key", "value").union(hosts), index_bytes or 0
        )
        match_rules = partial(
            _match_longest_rules, index=index, path_lengths=path_lengths
        )
        inputs = "path", _candidate_domains(depths)
        result = with_computed_columns(
            parsed, match_rules, "rule STRING, verdict STRING", *inputs
        )
    else:
        result = _join_with_rules(parsed, keyed_rules, depths, path_lengths)
    return result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _lower_case(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _candidate_domains(depths: Sequence[int]) -> Column:
    """Return ``host`` and its parent domains, limited to the label counts in ``depths``."""
    labels = _host_labels(F.col("host"))
    valid_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth <= F.size(labels)
    )
    return F.transform(
        valid_depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the ``key``, ``host`` and encoded verdict ``value`` of each distinct valid rule."""
    path = F.coalesce("path", F.lit(""))
    return (
        rules.filter(
            F.col("verdict").isin(*VERDICTS) & F.col("host").rlike(r"\A[^/?#]+\z")
        )
        .filter(path.rlike(r"\A(/[^?#]*)?\z"))
        .withColumn("host", _lower_case(F.col("host")))
        .groupBy(F.concat("host", path).alias("key"), "host")
        .agg(F.max(F.col("verdict") == "block").cast("int").alias("value"))
    )


def _match_longest_rules(
    paths: pa.Array, domains: pa.Array, index: DigestArray, path_lengths: Sequence[int]
) -> Columns:
    row_ids, domains = (
        domains.value_parent_indices().to_numpy(),
        domains.flatten().cast(pa.string()),
    )
    has_rules = (
        index.look_up(pc.binary_join_element_wise(domains, _HAS_RULES_MARKER, ""))
        != ABSENT
    )
    row_ids, domains = row_ids[has_rules], domains.filter(has_rules)
    candidate_paths = paths.take(row_ids).cast(pa.string())

    def match_prefixes(path_length: int) -> pa.Table:
        prefixes = pc.utf8_slice_codeunits(candidate_paths, 0, path_length)
        keys = pc.binary_join_element_wise(domains, prefixes, "")
        values = index.look_up(keys)
        lengths = {
            "length": pc.utf8_length(keys),
            "host_length": pc.utf8_length(domains),
        }
        candidates = pa.table({"row": row_ids, "key": keys, "value": values, **lengths})
        return candidates.filter(values != ABSENT)

    longest_first = [("length", "descending"), ("host_length", "descending")]
    matches = pa.concat_tables(map(match_prefixes, path_lengths or [0])).sort_by(
        longest_first
    )
    best_matches = matches.take(
        pc.index_in(np.arange(len(paths)), matches["row"].combine_chunks())
    )
    verdicts = pa.array(VERDICTS).take(best_matches["value"].combine_chunks())
    return {"rule": best_matches["key"].combine_chunks(), "verdict": verdicts}


def _join_with_rules(
    parsed: DataFrame,
    keyed_rules: DataFrame,
    depths: Sequence[int],
    path_lengths: Sequence[int],
) -> DataFrame:
    join_key = temp_column_name()
    match_col = temp_column_name()
    pages = parsed.withColumn(join_key, F.concat("host", "path"))
    url_counts = store(pages.groupBy(join_key, "host", "path").count())
    rule = make_struct(rule="key", verdict=F.lit(list(VERDICTS))[F.col("value")])
    best_matches = (
        url_counts.withColumn("domain", F.explode(_candidate_domains(depths)))
        .withColumn("length", F.explode(F.lit(path_lengths).cast("array<int>")))
        .withColumn("key", F.concat("domain", F.left("path", "length")))
        .join(keyed_rules.drop("host"), "key")
        .groupBy(join_key)
        .agg(
            F.max_by(rule, F.struct(F.length("key"), F.length("domain"))).alias(
                match_col
            )
        )
    )
    joined = salted_join(
        pages, best_matches, url_counts.select(join_key, "count"), "left"
    )
    with_rules = with_struct_fields(joined, F.col(match_col), ["rule", "verdict"])
    return with_rules.drop(join_key, match_col)
