import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm.digest_array import probe
from farehouse.llm.urls import filter_urls
from tests.llm.support import collect_in_order

# Synthetic rules and URLs.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("WWW.example.com", "/en/", "allow"),
    ("example.com", "/en/tie/", "block"),
    ("example.org", None, "allow"),
    ("example.org", "/é", "allow"),
    ("example.org", "/é", "block"),
    *[(f"site{i}.example.net", "/", "allow") for i in range(300)],
]
INVALID_RULES = [
    (None, "/", "block"),
    ("net", "/", None),
    ("net", "/", "?"),
    ("co", "m/", "block"),
]
HOSTS = [
    "com",
    "Example.COM",
    "a.www.example.com",
    "notexample.com",
    "example.com:80",
    "É.com",
]
HOSTS += [
    "example.org",
    ".example.org",
    "example.org.",
    "",
    "m.site7.example.net",
    "example.net",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/tie/1",
    "/été",
    "?to=/en/",
    "#/en/",
    "/en/\n?a://b",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    None,
    "",
    "example.com/en/",
    f"://{'a.' * 50_000}example.com/en/{'x' * 100_000}",
]


def judged(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + (path_prefix or "")),
            len(domain),
            domain.lower() + (path_prefix or ""),
            verdict,
        )
        for domain, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(path_prefix or "")
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 0], ids=["by index", "by join"])
def test_longest_matching_rule_takes_precedence(
    spark, documents, monkeypatch, max_index_bytes
):
    monkeypatch.setattr("farehouse.llm.digest_array.FILE_BYTES", 5000)
    pages_df = documents(
        URLS, clashing=["host", "verdict", "domain"]
    ).withColumnRenamed("text", "url")
    rules_df = spark.createDataFrame(
        RULES + INVALID_RULES, "host STRING, path STRING, verdict STRING"
    )
    results = collect_in_order(
        filter_urls(pages_df, rules_df, "block", max_index_bytes)
    )
    columns = "host", "path", "rule", "verdict"
    assert [tuple(row[name] for name in columns) for row in results] == list(
        map(judged, URLS)
    )
    assert {(row["key"], row["domain"]) for row in results} == {("mine", "mine")}


def test_default_verdict_applies_without_rules(spark):
    pages_df = spark.createDataFrame(
        [(0, "https://example.com/")], "row INT, url STRING"
    )
    rules_df = spark.createDataFrame([], "host STRING, path STRING, verdict STRING")
    (row,) = collect_in_order(filter_urls(pages_df, rules_df))
    assert (row["rule"], row["verdict"]) == (None, "allow")


def test_probe_resolves_digest_collisions_by_comparing_keys():
    entries = pa.record_batch({"digest": [1, 5, 5, 9], "key": ["a", "b", "c", "d"]})
    query_indices, entry_indices = probe(
        entries, pa.array(["c", "x", "b", "a"]), np.array([5, 5, 5, 2])
    )
    assert (query_indices.tolist(), entry_indices.tolist()) == ([0, 2], [2, 1])
