"""Exact two-hop (friends-of-friends) queries that avoid enumerating pairs of a hub's friends.

Paths of the form user - friend - other fall into three cases:

1. None of the three is a hub. The friend's adjacency list is sent to the user, so the number
   of ids a user receives is bounded by the square of the hub threshold.
2. An endpoint is a hub. These are counted from the hub's side, as rows spread across all tasks.
3. Only the middle user is a hub. These are derived from the users' hub sets; see ``hub_sets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.operators.graph import PAIR_KEY, FriendGraph, both_directions
from kithnet.operators.hub_sets import top_candidates_through_hubs, reach_through_hubs
from kithnet.plans.ranking import Order, top_rows_per_group
from kithnet.plans.sizes import estimate_shuffle_partitions
from kithnet.plans.staging import materialize, materialize_measured


def friend_suggestions(
    graph: FriendGraph, k: int = 10, min_mutual: int = 2
) -> DataFrame:
    """Rank each user's top ``k`` non-friends by mutual friend count, breaking ties by lowest id.

    Returns ``(user_id, place, candidate_id, mutual_count)``.
    """
    graph = graph.saved()
    users = _non_hub_users(graph)
    list_candidates = _candidates_from_lists(users, min_mutual)
    candidates = (
        top_rows_per_group(list_candidates, ["user_id"], _suggestion_order(), k)
        .drop("place")
        .unionByName(
            _hub_non_friend_pairs(graph).filter(f"mutual_count >= {min_mutual}")
        )
    )
    if graph.hubs.count is None or graph.hubs.count >= min_mutual:
        candidates = (
            candidates.unionByName(top_candidates_through_hubs(users, k, min_mutual))
            .groupBy("user_id", "other_id")
            .agg(F.expr("max(mutual_count) AS mutual_count"))
        )
    return top_rows_per_group(
        candidates, ["user_id"], _suggestion_order(), k
    ).selectExpr("user_id", "place", "other_id AS candidate_id", "mutual_count")


def suggestion_backtest(
    before: FriendGraph, after: FriendGraph, k: int = 10
) -> DataFrame:
    """Evaluate suggestions computed on ``before`` against the friendships added in ``after``.

    For each ``cutoff`` from 1 to ``k`` suggestions per user, returns ``suggested_count``,
    ``hit_count``, ``precision`` and ``recall``. Recall counts each new friendship once per
    direction. A ratio with a zero denominator is null.
    """
    before = before.saved()
    new_friendships = after.friendships.select(*PAIR_KEY).join(
        before.friendships, PAIR_KEY, "left_anti"
    )
    new_friendships, metrics = materialize_measured(
        new_friendships, "begun", ends="2 * count(*)"
    )
    hits = both_directions(new_friendships).selectExpr(
        "user_id", "friend_id AS candidate_id", "true AS hit"
    )
    labeled = friend_suggestions(before, k).join(
        hits, ["user_id", "candidate_id"], "left"
    )
    stack_args = ", ".join(
        f"{cutoff}, count_if(place <= {cutoff}), count_if(hit AND place <= {cutoff})"
        for cutoff in range(1, k + 1)
    )
    totals = labeled.selectExpr(
        f"stack({k}, {stack_args}) AS (cutoff, suggested_count, hit_count)"
    )
    return totals.selectExpr(
        "*",
        "try_divide(hit_count, suggested_count) AS precision",
        f"try_divide(hit_count, {metrics['ends']}L) AS recall",
    )


def friends_of_friends_count(graph: FriendGraph) -> DataFrame:
    """Count each user's friends and second-degree connections (non-friends with a mutual friend).

    Returns ``(user_id, friend_count, second_degree_count)``.
    """
    graph = graph.saved()
    users = _non_hub_users(graph)
    # Non-hub users within two hops either share a hub with the user or appear only in the
    # received lists. The total includes the user and their friends, who are subtracted below.
    list_only_counts = (
        _exchange_friend_lists(users)
        .selectExpr(
            "user_id",
            "if(shared_hubs IS NULL, ids, filter(ids, (id, at) -> shared_hubs[at] = 0)) AS ids",
        )
        # Repartition first: map-side aggregation would buffer every copy of a task's lists.
        .repartition("user_id")
        .groupBy("user_id")
        .agg(F.expr("size(array_distinct(flatten(collect_list(ids)))) AS reached"))
    )
    partial_counts = (
        list_only_counts.union(reach_through_hubs(users))
        .union(users.selectExpr("user_id", "-1 - size(friends)"))
        .union(_hub_non_friend_pairs(graph).selectExpr("user_id", "1"))
    )
    return (
        partial_counts.unionByName(graph.edges, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.expr("count(friend_id) AS friend_count"),
            F.expr("ifnull(sum(reached), 0) AS second_degree_count"),
        )
    )


def _suggestion_order() -> Order:
    return [F.desc("mutual_count"), "other_id"]


def _non_hub_users(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, friends, hubs)`` for each non-hub user.

    ``friends`` holds their non-hub friends, and ``hubs`` holds their hub friends, largest first.
    """
    users = (
        graph.hubs.with_sizes(graph.edges, own_size="user_id", size="friend_id")
        .filter("own_size = 0")
        .groupBy("user_id")
        .agg(
            F.expr("collect_list(if(size = 0, friend_id, NULL)) AS friends"),
            F.expr("collect_list(if(size > 0, struct(size, friend_id), NULL)) AS hubs"),
        )
        .selectExpr("user_id", "friends", "sort_array(hubs, false).friend_id AS hubs")
    )
    return materialize(users, "ordinary-users")


def _exchange_friend_lists(users: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, ids, shared_hubs)`` per directed edge between non-hub users.

    ``ids`` holds the friend and the friend's non-hub friends. ``shared_hubs`` holds the number
    of hubs the user shares with each of them, or is null if the user has no hub friends.
    """
    adjacency = (
        users.selectExpr(
            "explode(array_append(friends, user_id)) AS friend_id", "user_id", "hubs"
        )
        .groupBy("friend_id")
        .agg(F.expr("collect_list(struct(user_id, hubs)) AS members"))
        .selectExpr("*", "members.user_id AS ids")
    )
    shared_hubs_expr = (
        "transform(members, member -> size(array_intersect(member.hubs, hubs)))"
    )
    return (
        adjacency.selectExpr("*", "inline(members)")
        .filter("user_id <> friend_id")
        .selectExpr(
            "user_id",
            "friend_id",
            "ids",
            f"if(size(hubs) = 0, NULL, {shared_hubs_expr}) AS shared_hubs",
        )
    )


def _candidates_from_lists(users: DataFrame, min_mutual: int) -> DataFrame:
    """Return ``(user_id, other_id, mutual_count)`` for non-friends in each user's received lists.

    Most candidates occur only once and share no hub. When ``min_mutual`` is greater than 1, only
    repeat occurrences are exploded into rows. Sorting a user's ids makes the repeats adjacent.
    """
    num_skipped = int(min_mutual > 1)
    shared_hub_users_expr = (
        "if(shared_hubs IS NULL, NULL, filter(ids, (id, at) -> shared_hubs[at] > 0))"
    )
    aggregated = (
        _exchange_friend_lists(users)
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            F.expr("collect_list(friend_id) AS friends"),
            F.expr("sort_array(flatten(collect_list(ids))) AS met"),
            F.expr(f"flatten(collect_list({shared_hub_users_expr})) AS sharers"),
            F.expr("flatten(collect_list(array_remove(shared_hubs, 0))) AS shared"),
        )
    )
    occurrences_expr = f"filter(met, (id, at) -> id = get(met, at - {num_skipped}))"
    # Each row is either a candidate with its shared hub count, or an occurrence with a null count.
    explode_expr = f"inline_outer(arrays_zip(concat(sharers, {occurrences_expr}), shared)) AS (other_id, hubs)"
    return (
        aggregated.selectExpr("user_id", "friends", explode_expr)
        .filter("other_id <> user_id AND NOT array_contains(friends, other_id)")
        .groupBy("user_id", "other_id")
        .agg(
            F.expr(
                f"{num_skipped} + count_if(hubs IS NULL) + ifnull(max(hubs), 0) AS mutual_count"
            )
        )
        .filter(f"mutual_count >= {min_mutual}")
    )


def _hub_non_friend_pairs(graph: FriendGraph) -> DataFrame:
    """Count mutual friends for two-hop non-friend pairs in which at least one user is a hub.

    Returns ``(user_id, other_id, mutual_count)`` in both directions.
    """
    hubs = graph.hubs
    hub_edges = (
        hubs.with_sizes(graph.edges, size="user_id").filter("size > 0").drop("size")
    )
    second_hop = graph.edges.toDF("friend_id", "other_id")
    paths = hubs.join(second_hop, hub_edges, "friend_id").selectExpr(
        "user_id", "other_id", "false AS is_friend"
    )
    pairs = paths.union(hub_edges.selectExpr("user_id", "friend_id", "true"))
    pairs = hubs.with_sizes(pairs, size="other_id")

    def aggregate_non_friends(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "other_id")
            .agg(
                F.expr("count(*) AS mutual_count"),
                F.expr("bool_or(is_friend) AS is_friend"),
            )
            .filter("NOT is_friend AND user_id <> other_id")
            .drop("is_friend")
        )

    # Set the partition count explicitly: these rows compress so well that Spark would coalesce
    # millions of groups into one task. Hub-to-hub pairs can occur any number of times, so they
    # need map-side aggregation instead.
    hub_to_non_hub = pairs.filter("size = 0").repartition(
        estimate_shuffle_partitions(pairs), "other_id"
    )
    mirror_expr = (
        "stack(2, user_id, other_id, other_id, user_id) AS (user_id, other_id)"
    )
    symmetric_pairs = aggregate_non_friends(hub_to_non_hub).selectExpr(
        mirror_expr, "mutual_count"
    )
    return symmetric_pairs.union(aggregate_non_friends(pairs.filter("size > 0")))
