"""Triangle enumeration, the basis of all mutual-friend metrics on friendships.

Users are ranked with non-hubs first, by id, followed by hubs, by size. Each edge is oriented
towards its higher-ranked user, and each triangle is found once by intersecting the adjacency
lists of its two lowest-ranked users (Suri and Vassilvitskii, "Counting Triangles and the Curse
of the Last Reducer", 2011). A non-hub's list is bounded by the hub threshold. A hub's list
contains only larger hubs, so it is bounded by the square root of the number of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.ids import ordered_pair
from kithnet.operators.graph import PAIR_KEY, FriendGraph


def forward_lists(graph: FriendGraph, carry: str | None = None) -> DataFrame:
    """Return ``(low, ids)``: each user's higher-ranked friends, sorted by rank.

    If ``carry`` names a friendship column, its values are added as the parallel array ``carried``.
    """
    carry_expr = f", {carry} AS carried" if carry else ""
    sized_edges = graph.hubs.with_sizes(
        graph.friendships, size_a="user_a", size_b="user_b"
    )
    oriented_edges = sized_edges.selectExpr(
        # Make the key non-nullable. Otherwise Spark adds a null filter to one side of the
        # adjacency list self-join, which prevents exchange reuse between the two sides.
        "ifnull(if(size_a <= size_b, user_a, user_b), 0) AS low",
        "struct(greatest(size_a, size_b) AS size, if(size_a <= size_b, user_b, user_a) AS id"
        f"{carry_expr}) AS friend",
    )
    adjacency = oriented_edges.groupBy("low").agg(
        F.expr("sort_array(collect_list(friend)) AS friends")
    )
    return adjacency.selectExpr(
        "low", "friends.id AS ids", *(["friends.carried"] if carry else [])
    )


def open_wedges(adjacency: DataFrame) -> DataFrame:
    """Return ``(low, mid, ids)`` per edge, with the friends of ``low`` ranked after ``mid``."""
    carry_exprs = [
        "carried[at] AS low_mid",
        "slice(carried, at + 2, size(ids)) AS carried",
    ]
    return adjacency.selectExpr("*", "posexplode(ids) AS (at, mid)").selectExpr(
        "low",
        "mid",
        "slice(ids, at + 2, size(ids)) AS ids",
        *(carry_exprs if "carried" in adjacency.columns else []),
    )


def close_wedges(
    graph: FriendGraph, wedges: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Add ``tops``, the users who form a triangle with each edge (null or empty if none do)."""
    mid_adjacency = adjacency.toDF(
        "mid", *(f"mid_{name}" for name in adjacency.columns[1:])
    )
    joined = graph.hubs.join(wedges, mid_adjacency, "mid", "left", spread="low")
    return joined.selectExpr("*", "array_intersect(ids, mid_ids) AS tops")


def triangles(graph: FriendGraph, carry: str | None = None) -> DataFrame:
    """Return one ``(low, mid, top)`` row per triangle.

    If ``carry`` names a friendship column, ``low_mid``, ``low_top`` and ``mid_top`` hold its
    values for the three edges.
    """
    return _triangles_with_open_edges(graph, carry).filter("top IS NOT NULL")


def mutual_rows(graph: FriendGraph, carry: str | None = None) -> DataFrame:
    """Return one ``(user_a, user_b, mutual_id)`` row per friendship and mutual friend.

    A friendship may have one extra row with a null ``mutual_id``, and always does if it has no
    mutual friends. If ``carry`` names a column, ``own`` holds its value for the friendship, and
    ``one_leg`` and ``other_leg`` hold its values for the two edges to the mutual friend.
    """
    edge_columns = [
        ["low", "mid", "top", "low_mid", "low_top", "mid_top"],
        ["low", "top", "mid", "low_top", "low_mid", "mid_top"],
        ["mid", "top", "low", "mid_top", "low_mid", "low_top"],
    ]
    aliases = [
        "one",
        "other",
        "mutual_id",
        *(["own", "one_leg", "other_leg"] if carry else []),
    ]
    stack_args = ", ".join(
        column for columns in edge_columns for column in columns[: len(aliases)]
    )
    return (
        _triangles_with_open_edges(graph, carry)
        .selectExpr(f"stack(3, {stack_args}) AS ({', '.join(aliases)})")
        .filter("other IS NOT NULL")
        .select(*ordered_pair("one", "other"), *aliases[2:])
    )


def mutual_counts(graph: FriendGraph) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)`` for every friendship, including zero counts."""
    return (
        mutual_rows(graph)
        .groupBy(*PAIR_KEY)
        .agg(F.expr("count(mutual_id) AS mutual_count"))
    )


def dated_triangles(graph: FriendGraph) -> DataFrame:
    """Return ``(user_a, user_b, user_c, closed_at)`` per triangle, with users in id order.

    The graph must have a ``friends_since`` column. ``closed_at`` is the latest ``friends_since``
    of the three edges, or null if any of them is null.
    """
    return triangles(graph, "friends_since").selectExpr(
        "least(low, mid, top) AS user_a",
        "greatest(least(low, mid), least(greatest(low, mid), top)) AS user_b",
        "greatest(low, mid, top) AS user_c",
        "if(low_mid IS NULL OR low_top IS NULL OR mid_top IS NULL, NULL,"
        " greatest(low_mid, low_top, mid_top)) AS closed_at",
    )


def mutual_friend_cohesion(graph: FriendGraph) -> DataFrame:
    """Compute the edge density among the mutual friends of each friendship that has at least two.

    Each edge between mutual friends completes a 4-clique. Each 4-clique is found once by
    intersecting an edge's ``tops`` with the adjacency list of each user in ``tops``.
    """
    adjacency = forward_lists(graph)
    triangle_rows = close_wedges(graph, open_wedges(adjacency), adjacency).selectExpr(
        "low", "mid", "tops", "explode_outer(tops) AS top"
    )
    top_adjacency = adjacency.toDF("top", "top_ids")
    cliques = (
        graph.hubs.join(
            triangle_rows.filter("top IS NOT NULL"),
            top_adjacency,
            "top",
            "left",
            spread="low",
        )
        .selectExpr("low", "mid", "top", "array_intersect(tops, top_ids) AS fourths")
        .selectExpr("low", "mid", "top", "posexplode_outer(fourths) AS (at, fourth)")
        .selectExpr("*", "ifnull(at, 0) = 0 AS is_first")
    )
    clique_edges = cliques.selectExpr(
        "stack(6, low, mid, is_first, low, top, is_first, mid, top, is_first,"
        " low, fourth, false, mid, fourth, false, top, fourth, false) AS (one, other, is_mutual)",
        "fourth",
    )
    return (
        clique_edges.filter("other IS NOT NULL")
        .groupBy(*ordered_pair("one", "other"))
        .agg(
            F.expr("count_if(is_mutual) AS mutual_count"),
            F.expr("count(fourth) AS linked_pairs"),
        )
        .filter("mutual_count >= 2")
        .selectExpr(
            "*", "linked_pairs / (mutual_count / 2 * (mutual_count - 1)) AS cohesion"
        )
    )


def _triangles_with_open_edges(graph: FriendGraph, carry: str | None) -> DataFrame:
    """Return all triangles, plus a null-``top`` row for each ``(low, mid)`` edge without one."""
    adjacency = forward_lists(graph, carry)
    carry_exprs = [
        "low_mid",
        "get(carried, int(array_position(ids, top)) - 1) AS low_top",
        "get(mid_carried, int(array_position(mid_ids, top)) - 1) AS mid_top",
    ]
    return (
        close_wedges(graph, open_wedges(adjacency), adjacency)
        .selectExpr("*", "explode_outer(tops) AS top")
        .selectExpr("low", "mid", "top", *(carry_exprs if carry else []))
    )
