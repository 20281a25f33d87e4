from random import Random

import pytest

from farehouse.operators.graph import connected_components, find_nearest_seeds
from tests.support.compare import rows
from tests.support.plans import watching_writes

random = Random(5)
SHUFFLED_NODES = random.sample(range(-300, 300), 600)
GRAPHS = {
    "no edges": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (-(2**63), 2**63 - 1)],
    "ordered chain": [(node, node + 1) for node in range(600)],
    "shuffled chain": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "high hub": [(1000, node) for node in range(500)],
    "sparse": [(random.randrange(500), random.randrange(500)) for _ in range(300)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_naive_union_find(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        rows(connected_components(spark.createDataFrame(edges, "a LONG, b LONG")))
        == expected
    )


@pytest.mark.parametrize(
    "memberships, seeds",
    [
        (
            [(random.randrange(120), random.randrange(90)) for _ in range(190)],
            [3, 50, 77, 999],
        ),
        ([(node + offset, node) for node in range(25) for offset in (0, 1)], [0]),
        ([(node, 0) for node in range(400)], [300, 7]),
        ([(1, 0), (2, 0)], []),
    ],
    ids=["sparse", "chain", "one large group", "no seeds"],
)
def test_nearest_seeds_match_breadth_first_search(spark, memberships, seeds):
    visited = {seed: (0, seed) for seed in seeds}
    while True:
        candidates = [
            (node, visited[neighbor][0] + 1, visited[neighbor][1])
            for neighbor, neighbor_group in memberships
            if neighbor in visited
            for node, group in memberships
            if group == neighbor_group and node not in visited
        ]
        if not candidates:
            break
        visited |= {
            node: (hops, seed) for node, hops, seed in sorted(candidates, reverse=True)
        }

    nearest_df = find_nearest_seeds(
        spark.createDataFrame(memberships, "node LONG, shared LONG"),
        spark.createDataFrame([(seed,) for seed in seeds], "node LONG"),
    )
    assert rows(nearest_df) == sorted(
        (node, *hops_and_seed) for node, hops_and_seed in visited.items()
    )


def test_search_space_shrinks_with_each_hop(spark):
    chain_df = spark.range(10).selectExpr(
        "id DIV 2 + id % 2 AS node", "id DIV 2 AS shared"
    )
    row_counts = []
    with watching_writes(
        lambda df: "group" in df.columns and row_counts.append(df.count())
    ):
        find_nearest_seeds(chain_df, spark.range(1))
    assert row_counts == [10, 8, 6, 4, 2, 0]
