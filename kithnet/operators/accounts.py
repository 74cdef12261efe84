"""Remove accounts from the network by erasing them or merging them into other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.operators.changes import latest_profile_changes
from kithnet.operators.components import component_labels, assign_group_ids
from kithnet.operators.graph import ENTRY_KEY, FriendGraph
from kithnet.operators.similarity import duplicate_accounts
from kithnet.plans.skew import Hubs, skew_join
from kithnet.plans.staging import materialize


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest profile change is a deletion."""
    return latest_profile_changes(changes).filter("NOT present").select("user_id")


def lists_without(adjacency: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Return ``(user_id, friends)`` per line, dropping erased users' lines and erased friends.

    ``position`` distinguishes otherwise identical lines. Friend order and duplicates are preserved.
    """
    entries = adjacency.selectExpr(
        "user_id", "position", "posexplode_outer(friends) AS (at, id)"
    )
    erased_flags = erased_ids.selectExpr("user_id AS id", "true AS is_erased")
    # Empty lists use the owner's id as the join key, since null keys would all go to one task.
    flagged = skew_join(
        entries.withColumn("id", F.expr("ifnull(id, user_id)")), erased_flags, "id"
    )
    retained_expr = "collect_list(if(is_erased OR at IS NULL, NULL, struct(at, id)))"
    lines = flagged.groupBy("user_id", "position").agg(
        F.expr(f"sort_array({retained_expr}).id AS friends")
    )
    return skew_join(
        materialize(lines, "lists"), erased_ids, "user_id", "left_anti"
    ).drop("position")


def count_account_references(
    adjacency: DataFrame, profile_lines: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count the references to each of ``accounts`` in the parsed lines of both exports.

    Returns each account's ``adjacency_lines``, the ``own_entries`` on those lines, its
    ``profile_lines``, and its ``entries_elsewhere`` in the lists of users not in ``accounts``.
    """
    count_cols = [
        "adjacency_lines",
        "own_entries",
        "profile_lines",
        "entries_elsewhere",
    ]
    other_lines = skew_join(adjacency, accounts, "user_id", "left_anti")
    totals = (
        adjacency.selectExpr("user_id", "1", "size(friends)", "0", "0")
        .union(profile_lines.selectExpr("user_id", "0", "0", "1", "0"))
        .union(other_lines.selectExpr("explode(friends)", "0", "0", "0", "1"))
        .toDF("user_id", *count_cols)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return accounts.join(totals, "user_id", "left").fillna(0, count_cols)


def survivors(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, survivor_id)`` for accounts that transitively duplicate a smaller id."""
    matches = materialize(duplicate_accounts(graph, profiles), "matches")
    labels = component_labels(
        matches.selectExpr("0L AS scope", "user_a AS one", "user_b AS other")
    )
    labels = materialize(labels.selectExpr("node AS user_id", "label"), "labels")
    return (
        assign_group_ids(labels, "survivor")
        .filter("survivor_id < user_id")
        .drop("survivor_size")
    )


def remap_merged_links(links: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, listed_at, entry_count)`` with both ids mapped to survivors.

    Remapped entries are deduplicated, keeping the earliest timestamp, and self-links are dropped.
    """
    min_listed_at = F.expr("min(listed_at) AS listed_at")
    entries = (
        links.filter("user_id <> friend_id").groupBy(*ENTRY_KEY).agg(min_listed_at)
    )
    for id_col in ENTRY_KEY:
        entries = Hubs(links, id_col).join(
            entries, survivor_mapping.toDF(id_col, f"new_{id_col}"), id_col, "left"
        )
    return (
        entries.groupBy(
            *(
                F.expr(f"ifnull(new_{id_col}, {id_col}) AS {id_col}")
                for id_col in ENTRY_KEY
            )
        )
        .agg(min_listed_at, F.expr("count(*) AS entry_count"))
        .filter("user_id <> friend_id")
    )
