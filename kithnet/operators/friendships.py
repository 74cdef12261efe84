"""Per-friendship metrics and rankings based on mutual friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.operators.graph import PAIR_KEY, FriendGraph, both_directions
from kithnet.operators.triangles import mutual_counts, mutual_rows
from kithnet.plans.ranking import top_rows_per_group
from kithnet.plans.staging import materialize


def top_pairs_with_ties(
    graph: FriendGraph, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` friendships by mutual friend count, including ties, with both names.

    The ``k`` highest counts determine both the cutoff and the ranks, however many pairs tie.
    """
    counts = materialize(mutual_counts(graph), "mutual-counts")
    top_counts = (
        counts.select("mutual_count").orderBy(F.desc("mutual_count")).limit(k).collect()
    )
    top_counts_sql = f"cast(array({', '.join(str(count) for (count,) in top_counts)}) AS array<bigint>)"
    top_pairs = counts.filter(
        f"mutual_count >= array_min({top_counts_sql})"
    ).selectExpr("*", f"int(array_position({top_counts_sql}, mutual_count)) AS place")
    with_names = graph.attach_to_ends(top_pairs, profiles.select("user_id", "name"))
    return with_names.select("place", *PAIR_KEY, "name_a", "name_b", "mutual_count")


def top_pairs_per_state(
    graph: FriendGraph, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` friendships within each state, by mutual friends from any state."""
    with_states = graph.attach_to_ends(
        mutual_counts(graph), profiles.select("user_id", "state")
    )
    same_state = with_states.filter("state_a = state_b").withColumnRenamed(
        "state_a", "state"
    )
    top_pairs = top_rows_per_group(
        same_state, ["state"], [F.desc("mutual_count"), *PAIR_KEY], k
    )
    return top_pairs.select("state", "place", *PAIR_KEY, "mutual_count")


def closest_friends(graph: FriendGraph, profiles: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` friends by mutual friend count, with their names and states."""
    order_by = [F.desc("mutual_count"), "friend_id"]
    top_friends = top_rows_per_group(
        both_directions(mutual_counts(graph)), ["user_id"], order_by, k
    )
    friend_profiles = profiles.selectExpr(
        "user_id AS friend_id", "name AS friend_name", "state AS friend_state"
    )
    return graph.hubs.join(top_friends, friend_profiles, "friend_id", "left").select(
        "user_id", "place", "friend_id", "mutual_count", "friend_name", "friend_state"
    )


def friendship_strength(graph: FriendGraph) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count, overlap, weighted_score)`` for every friendship.

    ``overlap`` is the Jaccard similarity of the two users' other friends. ``weighted_score`` is
    the Adamic-Adar index, which gives more weight to mutual friends with fewer friends.
    """
    graph = graph.saved()
    # Attach the sum of both endpoints' degrees to each edge. The mutual friend's degree can be
    # derived from a triangle's three sums, which avoids a join on the much larger triangle table.
    degree_sums = graph.attach_to_ends(
        graph.friendships, graph.friend_counts, "inner"
    ).selectExpr(*PAIR_KEY, "friend_count_a + friend_count_b AS ends")
    return (
        mutual_rows(graph.with_friendships(degree_sums), carry="ends")
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("count(mutual_id) AS mutual_count"),
            F.expr("max(own) - 2 AS other_ends"),
            F.expr(
                "ifnull(sum(1 / ln((one_leg + other_leg - own) / 2)), 0) AS weighted_score"
            ),
        )
        .selectExpr(
            *PAIR_KEY,
            "mutual_count",
            "ifnull(try_divide(mutual_count, other_ends - mutual_count), 0) AS overlap",
            "weighted_score",
        )
    )


def mutual_friend_states(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Summarize the states of each friendship's mutual friends.

    Ties for ``top_state`` go to the state that sorts first.
    """
    states = profiles.filter("state IS NOT NULL").selectExpr(
        "user_id AS mutual_id", "state"
    )
    state_counts = (
        graph.hubs.join(
            mutual_rows(graph).filter("mutual_id IS NOT NULL"), states, "mutual_id"
        )
        .groupBy(*PAIR_KEY, "state")
        .agg(F.expr("count(*) AS residents"))
    )
    return state_counts.groupBy(*PAIR_KEY).agg(
        F.expr("sum(residents) AS located_count"),
        F.expr("count(*) AS state_count"),
        F.expr("min(struct(-residents, state)).state AS top_state"),
        F.expr("max(residents) AS top_count"),
    )
