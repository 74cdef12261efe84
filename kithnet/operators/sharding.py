"""Partition users into load-balanced shards that co-locate most friends.

Users are sorted by community and split into ranges of equal load, weighted by friend count. Only
communities at a range boundary are split, and a shard exceeds the mean load by less than its last
user's weight. Each community is sorted near the one it is most strongly connected to, which also
keeps many cross-community friendships within a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.operators.communities import friend_communities
from kithnet.operators.components import component_labels
from kithnet.operators.graph import PAIR_KEY, FriendGraph, both_directions
from kithnet.plans.ranking import with_exclusive_prefix_sum
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize, materialize_measured


def assign_shards(graph: FriendGraph, num_shards: int) -> DataFrame:
    """Return ``(user_id, shard)`` for users with at least one friend. Shard ids start at 0."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    graph = graph.saved()
    users, metrics = materialize_measured(
        friend_communities(graph).join(graph.friend_counts, "user_id"),
        "communities",
        load="ifnull(sum(friend_count), 1)",
    )
    clustered = skew_join(
        users, _merge_closest_communities(graph, users), "community_id"
    )
    clustered = clustered.withColumn(
        "place", F.expr("xxhash64(ifnull(neighbourhood, community_id))")
    )
    load_offsets = with_exclusive_prefix_sum(
        clustered, ["place", "community_id", "user_id"], "friend_count"
    )
    return load_offsets.selectExpr(
        "user_id", f"int(before * {num_shards} div {metrics['load']}) AS shard"
    )


def _merge_closest_communities(graph: FriendGraph, users: DataFrame) -> DataFrame:
    """Return ``(community_id, neighbourhood)``, merging each community with its closest neighbour."""
    members = users.selectExpr(
        "user_id", "community_id AS home", "community_size AS size"
    )
    labelled_edges = graph.attach_to_ends(
        graph.friendships.select(*PAIR_KEY), members, "inner"
    )
    closest = (
        both_directions(labelled_edges.filter("home_a <> home_b"), "home", "size")
        .groupBy("home", "friend_home", "friend_size")
        .count()
        .groupBy("home")
        .agg(
            F.expr(
                "max(struct(count / sqrt(friend_size), friend_home)).friend_home AS other"
            )
        )
    )
    merge_edges = materialize(
        closest.selectExpr("0L AS scope", "home AS one", "other"), "closest"
    )
    components = component_labels(merge_edges).selectExpr(
        "node AS community_id", "label AS neighbourhood"
    )
    return materialize(components, "neighbourhoods")
