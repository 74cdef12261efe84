"""Merge, validate and repair exported friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.ids import ordered_pair
from kithnet.operators.graph import ENTRY_KEY, both_directions, edges, entries


def merge_lists(adjacency: DataFrame) -> DataFrame:
    """Return ``(user_id, friends, line_count)`` with each user's distinct friend ids, ascending.

    Ids are deduplicated before the shuffle, so a user's group is no larger than their result.
    """
    return (
        adjacency.selectExpr("user_id", "posexplode_outer(friends) AS (at, friend_id)")
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_set(friend_id)) AS friends"),
            F.expr("count_if(ifnull(at, 0) = 0) AS line_count"),
        )
    )


def counted_edges(links: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, times_listed, listed_back)`` for each distinct directed edge.

    Both directions of a pair are aggregated together, which avoids a self-join to find the
    reverse edge. Self-loops count as reciprocated.
    """
    pair_counts = (
        entries(links)
        .groupBy(*ordered_pair(*ENTRY_KEY))
        .agg(
            F.expr("count_if(user_id <= friend_id) AS times_a"),
            F.expr("count_if(user_id > friend_id) AS times_b"),
        )
    )
    return (
        both_directions(pair_counts, "times")
        .filter("times > 0")
        .selectExpr(
            *ENTRY_KEY,
            "times AS times_listed",
            "friend_times > 0 OR user_id = friend_id AS listed_back",
        )
    )


def graph_violations(
    adjacency: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Check that the friend lists form a simple undirected graph.

    Returns ``(violation, user_id, friend_id)``. Edge-level violations are 'one_sided',
    'self_loop' and 'repeated_edge'. User-level violations have a null ``friend_id``:
    'repeated_user' for a user with multiple rows, and 'missing_profile' for one who lists
    someone but isn't in ``profiles``. Only ids are read from ``profiles``; duplicates are allowed.
    """
    edge_violations = _explode_failed_checks(
        counted_edges(adjacency),
        "friend_id",
        one_sided="NOT listed_back",
        self_loop="user_id = friend_id",
        repeated_edge="times_listed > 1",
    )
    user_flags = adjacency.selectExpr(
        "user_id", "size(friends) > 0 AS lists", "false AS is_profile"
    )
    checks = {"repeated_user": "line_count > 1"}
    if profiles is not None:
        user_flags = user_flags.union(profiles.selectExpr("user_id", "false", "true"))
        checks["missing_profile"] = "lists AND NOT has_profile"
    user_stats = user_flags.groupBy("user_id").agg(
        F.expr("count_if(NOT is_profile) AS line_count"),
        F.expr("bool_or(lists) AS lists"),
        F.expr("bool_or(is_profile) AS has_profile"),
    )
    return edge_violations.unionByName(
        _explode_failed_checks(user_stats, "bigint(NULL)", **checks)
    )


def repair_lists(adjacency: DataFrame) -> DataFrame:
    """Drop unreciprocated edges, self-loops and duplicates from each friend list.

    Returns ``(user_id, friends, dropped_count)`` with ``friends`` in ascending order.
    """
    validated_edges = counted_edges(adjacency).selectExpr(
        "user_id",
        "if(listed_back, nullif(friend_id, user_id), NULL) AS kept_id",
        "times_listed",
    )
    return (
        validated_edges.union(adjacency.selectExpr("user_id", "NULL", "0"))
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list(kept_id)) AS friends"),
            F.expr("sum(times_listed) - count(kept_id) AS dropped_count"),
        )
    )


def reconcile(adjacency: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, found_in, first_listed_at)`` for edges in only one source.

    ``found_in`` is 'text' for ``adjacency`` and 'links' for ``links``.
    """
    text_edges = edges(adjacency).selectExpr(
        *ENTRY_KEY, "timestamp(NULL) AS listed_at", "true AS text"
    )
    return (
        text_edges.union(links.selectExpr(*ENTRY_KEY, "listed_at", "false"))
        .filter("user_id IS NOT NULL AND friend_id IS NOT NULL")
        .groupBy(*ENTRY_KEY)
        .agg(
            F.expr("bool_or(text) AS in_text"),
            F.expr("bool_or(NOT text) AS in_links"),
            F.expr("min(listed_at) AS first_listed_at"),
        )
        .filter("in_text <> in_links")
        .selectExpr(
            *ENTRY_KEY, "if(in_text, 'text', 'links') AS found_in", "first_listed_at"
        )
    )


def list_reciprocity(links: DataFrame) -> DataFrame:
    """Return each user's out-degree, in-degree, reciprocal edge count and reciprocity rate."""
    directed_edges = counted_edges(links).filter("user_id <> friend_id")
    endpoints = directed_edges.selectExpr(
        "stack(2, user_id, true, friend_id, false) AS (id, lists)", "listed_back"
    )
    return endpoints.groupBy(F.expr("id AS user_id")).agg(
        F.expr("count_if(lists) AS lists_count"),
        F.expr("count_if(NOT lists) AS listed_by_count"),
        F.expr("count_if(lists AND listed_back) AS friend_count"),
        F.expr(
            "try_divide(count_if(lists AND listed_back), count_if(lists)) AS answered_share"
        ),
    )


def _explode_failed_checks(df: DataFrame, friend_id: str, **checks: str) -> DataFrame:
    """Emit one violation row for each condition in ``checks`` that an input row matches."""
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return df.selectExpr(
        f"stack({len(checks)}, {check_exprs}) AS violation",
        "user_id",
        f"{friend_id} AS friend_id",
    ).filter("violation IS NOT NULL")
