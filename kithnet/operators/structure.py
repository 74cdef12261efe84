"""Network structure metrics: clustering, totals, distributions and monthly growth.

Running totals are computed after aggregation, over one row per month or per distinct count. A
network of n friendships has fewer than 2 * sqrt(n) + 1 distinct friend counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.dates import utc_month
from kithnet.operators.graph import PAIR_KEY, FriendGraph, both_directions
from kithnet.operators.triangles import mutual_counts, mutual_rows, triangles

_FRIEND_PAIRS_SQL = "(friend_count / 2 * (friend_count - 1))"


def local_clustering(graph: FriendGraph) -> DataFrame:
    """Compute the local clustering coefficient of each user with at least one friend.

    Returns ``(user_id, friend_count, triangle_count, lone_count, clustering)``. ``clustering`` is
    the fraction of pairs of the user's friends who are friends with each other, and ``lone_count``
    is the number of friends with whom the user has no mutual friend.
    """
    return _aggregate_clustering(both_directions(mutual_counts(graph)))


def user_clustering(graph: FriendGraph) -> DataFrame:
    """Return :func:`local_clustering` plus ``mean_friend_count``, the average neighbour degree."""
    graph = graph.saved()
    friend_degrees = graph.friend_counts.toDF("friend_id", "their_count")
    edges = graph.hubs.join(
        both_directions(mutual_counts(graph)), friend_degrees, "friend_id"
    )
    return _aggregate_clustering(edges, "avg(their_count) AS mean_friend_count").select(
        "user_id",
        "friend_count",
        "triangle_count",
        "clustering",
        "lone_count",
        "mean_friend_count",
    )


def network_summary(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return one row of summary statistics over all users with a profile or a friend."""
    graph = graph.saved()
    users_and_triangles = _all_friend_counts(graph, profiles).unionByName(
        triangles(graph).select("top"), allowMissingColumns=True
    )
    return users_and_triangles.selectExpr(
        "count(friend_count) AS user_count",
        "count_if(friend_count = 0) AS friendless_count",
        "ifnull(sum(friend_count), 0) div 2 AS friendship_count",
        "avg(friend_count) AS mean_friend_count",
        "max(friend_count) AS max_friend_count",
        "count(top) AS triangle_count",
        f"try_divide(3 * count(top), sum({_FRIEND_PAIRS_SQL})) AS transitivity",
    )


def friend_count_distribution(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(friend_count, user_count, share_at_least)``, including users with no friends."""
    return (
        _all_friend_counts(graph, profiles)
        .groupBy("friend_count")
        .agg(F.expr("count(*) AS user_count"))
        .selectExpr(
            "*",
            "sum(user_count) OVER (ORDER BY friend_count DESC) / sum(user_count) OVER ()"
            " AS share_at_least",
        )
    )


def mutual_count_distribution(graph: FriendGraph) -> DataFrame:
    """Return ``(mutual_count, pair_count, share_at_most)`` over all friendships."""
    return (
        mutual_counts(graph)
        .groupBy("mutual_count")
        .agg(F.expr("count(*) AS pair_count"))
        .selectExpr(
            "*",
            "sum(pair_count) OVER (ORDER BY mutual_count) / sum(pair_count) OVER ()"
            " AS share_at_most",
        )
    )


def monthly_growth(graph: FriendGraph) -> DataFrame:
    """Count new friendships and newly connected users per UTC month, with running totals.

    ``graph`` must include ``friends_since``; friendships where it is null are excluded.
    """
    per_user_month = (
        both_directions(_filter_dated_friendships(graph).friendships)
        .groupBy("user_id", utc_month("friends_since").alias("month_start"))
        .agg(F.expr("count_if(user_id < friend_id) AS started"))
        .selectExpr(
            "*",
            "month_start = min(month_start) OVER (PARTITION BY user_id) AS is_first",
        )
    )
    return (
        per_user_month.groupBy("month_start")
        .agg(
            F.expr("sum(started) AS new_friendships"),
            F.expr("count_if(is_first) AS new_users"),
        )
        .selectExpr(
            "*",
            "sum(new_friendships) OVER (ORDER BY month_start) AS total_friendships",
            "sum(new_users) OVER (ORDER BY month_start) AS total_users",
        )
    )


def monthly_introductions(graph: FriendGraph) -> DataFrame:
    """Count new friendships with a prior mutual friend (triadic closures) per UTC month.

    ``graph`` must include ``friends_since``; friendships where it is null are excluded.
    """
    return (
        mutual_rows(_filter_dated_friendships(graph), carry="friends_since")
        .groupBy(*PAIR_KEY, "own")
        .agg(F.expr("count_if(one_leg < own AND other_leg < own) AS prior_count"))
        .groupBy(utc_month("own").alias("month_start"))
        .agg(
            F.expr("count(*) AS new_friendships"),
            F.expr("count_if(prior_count > 0) AS introduced_count"),
            F.expr("avg(prior_count) AS mean_prior_count"),
        )
    )


def _aggregate_clustering(edges: DataFrame, *extra_aggs: str) -> DataFrame:
    agg_exprs = [
        "count(*) AS friend_count",
        "sum(mutual_count) div 2 AS triangle_count",
        "count_if(mutual_count = 0) AS lone_count",
        *extra_aggs,
    ]
    return (
        edges.groupBy("user_id")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"ifnull(try_divide(triangle_count, {_FRIEND_PAIRS_SQL}), 0) AS clustering",
        )
    )


def _all_friend_counts(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    edges_and_users = graph.edges.unionByName(
        profiles.select("user_id"), allowMissingColumns=True
    )
    return edges_and_users.groupBy("user_id").agg(
        F.expr("count(friend_id) AS friend_count")
    )


def _filter_dated_friendships(graph: FriendGraph) -> FriendGraph:
    return graph.with_friendships(graph.friendships.filter("friends_since IS NOT NULL"))
