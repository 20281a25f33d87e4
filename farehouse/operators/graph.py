"""Graph algorithms as iterative joins, checkpointed so executor loss repeats only one iteration.

Neighbours are never collected into lists. Minimums are aggregated and joined back, with
high-degree nodes salted so that their edges stay distributed across many tasks.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.skew import HotKeys, hot_keys, salted_lookup
from farehouse.sources.scratch import IterationScratch, materialize, new_scratch_path


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node id in its ``component``.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten
    a path by at least half per iteration rather than by one edge.
    """
    src, dst = edges_df.columns
    oriented_df = edges_df.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("component")
    )
    scratch = IterationScratch()
    current_edges_df = scratch.store(oriented_df.distinct())
    while not _is_star_forest(current_edges_df):
        hot_nodes = hot_keys(current_edges_df, "node", "component")
        current_edges_df = scratch.store(
            _small_star(_large_star(current_edges_df, hot_nodes), hot_nodes)
        )
    return current_edges_df


def find_nearest_seeds(memberships_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in which nodes sharing a group are one hop apart.

    ``memberships_df`` has a node and a group column; ``seeds_df`` holds distinct nodes. Returns each
    reachable ``node``, its minimum ``hops`` and the smallest ``seed`` at that distance. Traversing
    through the groups avoids a pairwise join of their members. Each iteration drops the visited
    nodes and groups, so it reads less data than the previous one.
    """
    spark = seeds_df.sparkSession
    scratch = IterationScratch()
    levels_path = new_scratch_path(spark)
    members_df = materialize(memberships_df.distinct()).toDF("node", "group")
    join_on_node = partial(
        salted_lookup, key="node", hot=hot_keys(members_df, "node"), row_id="group"
    )
    join_on_group = partial(
        salted_lookup, key="group", hot=hot_keys(members_df, "group"), row_id="node"
    )
    shared_groups_df = members_df.groupBy("group").count().filter(F.col("count") > 1)
    members_df = join_on_group(members_df, shared_groups_df, how="semi")
    reached_df = seeds_df.toDF("node").withColumn("seed", F.col("node"))
    for hops in count():
        frontier_df = materialize(reached_df, f"{levels_path}/hops={hops}")
        if frontier_df.isEmpty():
            break
        members_df = scratch.store(join_on_node(members_df, frontier_df))
        group_seeds_df = _get_min_seed(members_df.filter(F.isnotnull("seed")), "group")
        unvisited_df = members_df.filter(F.isnull("seed")).drop("seed")
        reached_df = _get_min_seed(
            join_on_group(unvisited_df, group_seeds_df, how="inner"), "node"
        )
        members_df = join_on_group(unvisited_df, group_seeds_df, how="anti")
    schema = frontier_df.withColumn("hops", F.lit(0)).schema
    return spark.read.schema(schema).parquet(levels_path).select("node", "hops", "seed")


def _get_min_seed(reached_df: DataFrame, key: str) -> DataFrame:
    return reached_df.groupBy(key).agg(F.min("seed").alias("seed"))


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges_df: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed(
        "node", "component"
    )
    joined_df = salted_lookup(
        edges_df, min_neighbours_df, "component", hot_nodes, row_id="node"
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "component").alias("component")
    )


def _small_star(edges_df: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    node = F.col("node")
    neighbour = F.col("component")
    min_neighbour = F.col("lowest")
    larger_endpoint = F.when(neighbour == min_neighbour, node).otherwise(neighbour)
    return (
        salted_lookup(
            edges_df,
            _get_min_neighbours(edges_df),
            "node",
            hot_nodes,
            row_id="component",
        )
        .select(larger_endpoint.alias("node"), min_neighbour.alias("component"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    return (
        edges_df.unpivot([], ["node", "component"], "end", "id")
        .groupBy("id")
        .agg(
            (F.bool_or(F.col("end") == "node") & (F.count("*") > 1)).alias(
                "is_unsettled"
            )
        )
        .filter("is_unsettled")
        .isEmpty()
    )
