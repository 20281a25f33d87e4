"""Graph-based fraud detection over rider-driver pairs and shared vehicles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.money import sum_amounts
from farehouse.functions.rides import is_completed, has_fraud_flag
from farehouse.models.registry import Source, Tables
from farehouse.models.staging import filter_valid_keys
from farehouse.operators.dedup import get_first_per_key
from farehouse.operators.graph import connected_components, find_nearest_seeds
from farehouse.operators.joins import lookup_join, union_all
from farehouse.operators.skew import hot_keys, salted_lookup
from farehouse.sources.raw import DRIVERS
from farehouse.sources.scratch import materialize

# Steps within one query plan reuse the shuffle of the edges; checkpointing keeps that plan short.
STEPS_PER_CHECKPOINT = 5


def aggregate_rider_driver_pairs(trip_facts: DataFrame) -> DataFrame:
    """Aggregate trip counts and revenue per rider-driver pair."""
    return (
        trip_facts.filter(F.isnotnull("rider_id") & F.isnotnull("driver_id"))
        .groupBy("rider_id", "driver_id")
        .agg(
            F.count("*").alias("pair_trips"),
            F.count_if(has_fraud_flag()).alias("flagged_trips"),
            sum_amounts("actual_fare").alias("gross_revenue"),
        )
    )


def find_frequent_pairs(
    trip_facts: DataFrame, min_trips: int, min_rider_share: float
) -> DataFrame:
    """Find pairs that reach both the minimum count and share of the rider's completed trips."""
    pairs = materialize(aggregate_rider_driver_pairs(trip_facts.filter(is_completed())))
    pair_trips = F.col("pair_trips")
    skewed_keys = hot_keys(pairs, "rider_id", "driver_id")

    def add_trip_share(
        candidate_pairs: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        id_col, share_col = f"{side}_id", f"{side}_share"
        member_totals = pairs.groupBy(id_col).agg(
            F.sum(pair_trips).alias("member_trips")
        )
        joined = salted_lookup(
            candidate_pairs,
            member_totals,
            id_col,
            skewed_keys,
            row_id=f"{other_side}_id",
        )
        return joined.withColumn(share_col, pair_trips / F.col("member_trips")).drop(
            "member_trips"
        )

    frequent_pairs = add_trip_share(
        pairs.filter(pair_trips >= min_trips), "rider", "driver"
    )
    high_share_pairs = frequent_pairs.filter(F.col("rider_share") >= min_rider_share)
    return add_trip_share(high_share_pairs, "driver", "rider").select(
        "rider_id",
        "driver_id",
        "pair_trips",
        "rider_share",
        "driver_share",
        "flagged_trips",
        "gross_revenue",
    )


def find_fraud_rings(trip_facts: DataFrame, min_flagged_trips: int) -> DataFrame:
    """Find the connected components of rider-driver pairs with enough flagged trips.

    Each rider's drivers are linked to the one with the lowest id. This yields a driver-only
    graph with the same components, half the path lengths and no increase in edge count.
    """
    edges = materialize(
        aggregate_rider_driver_pairs(trip_facts.filter(has_fraud_flag()))
        .filter(F.col("pair_trips") >= min_flagged_trips)
        .select("rider_id", "driver_id", "pair_trips")
    )
    riders = edges.groupBy("rider_id").agg(
        F.min("driver_id").alias("node"), F.sum("pair_trips").alias("flagged_trips")
    )
    skewed_keys = hot_keys(edges, "rider_id", "driver_id")
    driver_edges = salted_lookup(
        edges, riders, "rider_id", skewed_keys, row_id="driver_id"
    )
    components = connected_components(driver_edges.select("driver_id", "node"))
    members = union_all(
        [
            riders.select(*_member_key_columns("rider"), "node", "flagged_trips"),
            edges.select(
                *_member_key_columns("driver"), F.col("driver_id").alias("node")
            ).distinct(),
        ]
    )
    assignments = salted_lookup(
        members, components, "node", {"node": skewed_keys["driver_id"]}, "member_id"
    )
    assignments = materialize(
        assignments.withColumn("ring_id", F.coalesce("component", "node"))
    )
    ring_stats = assignments.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.sum("flagged_trips").alias("ring_flagged_trips"),
    )
    ring_members = assignments.select("member_type", "member_id", "ring_id")
    return salted_lookup(
        ring_members,
        ring_stats,
        "ring_id",
        hot_keys(ring_members, "ring_id"),
        row_id="member_id",
    )


def propagate_risk(trip_facts: DataFrame, steps: int, own_weight: float) -> DataFrame:
    """Propagate each member's share of flagged trips to their neighbors for ``steps`` iterations.

    The rider-driver graph is bipartite, so passes over the edges can alternate between the two
    sides. Pass n computes its side's risk ``before`` and ``after`` step n from the other side's
    two scores in pass n - 1. Each step therefore takes one pass rather than one per side.
    """
    edges = materialize(aggregate_rider_driver_pairs(trip_facts).drop("gross_revenue"))
    skewed_keys = hot_keys(edges, "rider_id", "driver_id")
    trip_count = F.sum("pair_trips")
    own_share = F.sum("flagged_trips") / trip_count

    def blend_risk(neighbor_risk_col: str) -> Column:
        mean_neighbor_risk = (
            F.sum(F.col("pair_trips") * F.col(neighbor_risk_col)) / trip_count
        )
        return own_weight * own_share + (1 - own_weight) * mean_neighbor_risk

    def aggregate_scores(
        df: DataFrame, side: str, risk_before: Column, risk_after: Column
    ) -> DataFrame:
        return df.groupBy(f"{side}_id").agg(
            trip_count.alias("trips"),
            own_share.alias("own_share"),
            risk_before.alias("before"),
            risk_after.alias("after"),
        )

    def select_output(df: DataFrame, side: str, risk_col: str) -> DataFrame:
        return df.select(
            *_member_key_columns(side),
            "trips",
            "own_share",
            F.col(risk_col).alias("risk"),
        )

    side, other_side = "rider", "driver"
    scores = aggregate_scores(edges, side, own_share, own_share)
    for step in range(steps + 1):
        previous_scores = (
            materialize(scores) if step and step % STEPS_PER_CHECKPOINT == 0 else scores
        )
        side, other_side = other_side, side
        neighbor_risks = previous_scores.drop("trips", "own_share")
        edges_with_risk = salted_lookup(
            edges, neighbor_risks, f"{other_side}_id", skewed_keys, row_id=f"{side}_id"
        )
        risk_before = blend_risk("before") if step else own_share
        scores = aggregate_scores(
            edges_with_risk, side, risk_before, blend_risk("after")
        )
    return select_output(previous_scores, other_side, "after").union(
        select_output(scores, side, "before")
    )


def find_shared_vehicle_links(trips: DataFrame, raw_drivers: DataFrame) -> DataFrame:
    """Find known drivers reachable from a currently suspended driver through shared vehicles."""
    newest_first = [F.desc("updated_at"), F.desc("load_seq")]
    drivers = get_first_per_key(
        filter_valid_keys(raw_drivers, DRIVERS), ["driver_id"], newest_first
    )
    suspended_drivers = drivers.filter(F.col("driver_status") == "suspended").select(
        "driver_id"
    )
    driver_vehicles = (
        trips.filter(F.col("vehicle_id") != "")
        .select("driver_id", "vehicle_id")
        .distinct()
    )
    reachable_drivers = find_nearest_seeds(
        lookup_join(driver_vehicles, drivers, ["driver_id"], "semi"), suspended_drivers
    )
    return reachable_drivers.withColumnsRenamed(
        {"node": "driver_id", "seed": "suspended_driver_id"}
    )


def rider_driver_collusion_pairs(
    spark: SparkSession,
    source: Source,
    min_trips: int = 5,
    min_rider_share: float = 0.5,
) -> DataFrame:
    """Find riders who mostly travel with one driver, with each pair's flagged trip count.

    Dispatch rarely matches the same rider and driver again, so such a pair may be faking trips.
    """
    return find_frequent_pairs(
        Tables(spark, source)["facts_trips"], min_trips, min_rider_share
    )


def fraud_rings(
    spark: SparkSession, source: Source, min_flagged_trips: int = 2
) -> DataFrame:
    """Group riders and drivers connected by repeated flagged trips into fraud rings.

    The result has one row per member. ``ring_id`` is the ring's lowest driver id. Ring size and
    flagged trip count are included so that investigators can start with the largest rings.
    """
    return find_fraud_rings(Tables(spark, source)["facts_trips"], min_flagged_trips)


def fraud_risk_propagation(
    spark: SparkSession, source: Source, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Score every rider and driver by propagating fraud risk over the rider-driver graph.

    Risk starts as the member's share of flagged trips. Each step takes a weighted average of that
    share and the trip-weighted mean risk of the member's neighbors, so it stays between 0 and 1.
    """
    return propagate_risk(Tables(spark, source)["facts_trips"], steps, own_weight)


def suspended_driver_vehicle_links(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each driver's distance to the nearest suspended driver through shared vehicles.

    A suspended driver may keep using the same vehicle under another account. Each reachable driver
    gets the minimum ``hops`` and the nearest suspended driver, with ties broken by lowest id.
    """
    tables = Tables(spark, source)
    return find_shared_vehicle_links(tables["stg_trips"], tables["drivers_raw"])


def _member_key_columns(member_type: str) -> list[Column]:
    """Return a member's composite key of type and id, since rider and driver ids can collide."""
    return [
        F.lit(member_type).alias("member_type"),
        F.col(f"{member_type}_id").alias("member_id"),
    ]
