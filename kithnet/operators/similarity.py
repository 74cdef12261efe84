"""Find users with similar friend sets without an all-pairs comparison.

Both searches use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two users with at least
n mutual friends still share one after each drops their n - 1 highest-degree friends. This keeps
hubs out of the candidate generation join without introducing false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.ids import ordered_pair
from kithnet.operators.graph import PAIR_KEY, FriendGraph, both_directions
from kithnet.operators.pairs import connected_pairs
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize

# Prevents floating-point error from pushing an integer bound up to the next integer.
_EPSILON = 1e-9


def duplicate_accounts(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return profile pairs with the same name and birth date and at least two mutual friends.

    Names are trimmed and compared case-insensitively; birth dates are compared as strings.
    """
    graph = graph.saved()
    blocking_key = ["name", "birth_date"]
    normalized = profiles.selectExpr(
        "user_id", "lower(trim(name)) AS name", "birth_date"
    )
    normalized = normalized.filter("name <> '' AND birth_date <> ''")
    duplicate_keys = (
        normalized.groupBy(*blocking_key).count().filter("count > 1").drop("count")
    )
    matched_users = materialize(
        skew_join(normalized, duplicate_keys, blocking_key, "left_semi"), "namesakes"
    )

    friends = graph.hubs.join(graph.edges, matched_users, "user_id")
    friends = materialize(
        graph.hubs.with_sizes(friends, size="friend_id"), "namesake-friends"
    )
    highest_degree_friends = friends.groupBy("user_id").agg(
        F.expr("max(struct(size, friend_id)).friend_id AS friend_id")
    )
    prefix = friends.join(
        highest_degree_friends, ["user_id", "friend_id"], "left_anti"
    ).drop("size")
    left, right = (prefix.withColumnRenamed("user_id", key_col) for key_col in PAIR_KEY)
    joined = graph.hubs.join(
        left, right, [*blocking_key, "friend_id"], hot=["friend_id"]
    )
    candidates = joined.filter("user_a < user_b").select(*PAIR_KEY).distinct()
    pair_counts = connected_pairs(graph, materialize(candidates, "candidates"))
    return pair_counts.filter("mutual_count >= 2").select(*PAIR_KEY, "mutual_count")


def similar_friend_sets(
    graph: FriendGraph, min_similarity: float = 0.5, min_mutual: int = 3
) -> DataFrame:
    """Find all pairs, friends or not, whose friend sets meet a Jaccard similarity threshold.

    Returns ``(user_a, user_b, mutual_count, similarity)``.
    """
    if not 0 < min_similarity <= 1 or min_mutual < 1:
        raise ValueError(
            "min_similarity must lie in (0, 1] and min_mutual must be positive"
        )
    graph = graph.saved()
    candidates = materialize(
        _similar_candidates(graph, min_similarity, min_mutual), "candidates"
    )
    pair_counts = connected_pairs(graph, candidates).join(candidates, PAIR_KEY)
    return pair_counts.selectExpr(
        *PAIR_KEY, "mutual_count", "mutual_count / (ends - mutual_count) AS similarity"
    ).filter(f"mutual_count >= {min_mutual} AND similarity >= {min_similarity}D")


def _similar_candidates(
    graph: FriendGraph, min_similarity: float, min_mutual: int
) -> DataFrame:
    """Return candidate ``(user_a, user_b, ends)`` rows; ``ends`` is the sum of both friend counts.

    Two users match on their lowest-degree mutual friend, and each must have enough friends
    remaining from that position (the positional filter of Xiao et al., 2008). Each bit that
    differs between their signatures implies one more unshared friend (Sandes et al., 2020).
    """
    overlap_ratio = min_similarity / (1 + min_similarity) - _EPSILON
    prefix = _with_remaining_friend_counts(graph).filter(
        f"remaining >= greatest({min_mutual}, {min_similarity - _EPSILON} * size)"
    )
    prefix = materialize(prefix, "prefixes")
    index_prefix = prefix.filter(f"remaining >= {2 * overlap_ratio} * size").selectExpr(
        "friend_id",
        "user_id AS other_id",
        *(f"{name} AS other_{name}" for name in ("size", "signature", "remaining")),
    )
    max_overlap_sql = (
        "least(remaining, other_remaining,"
        " (size + other_size - bit_count(signature ^ other_signature)) div 2)"
    )
    return (
        graph.hubs.join(prefix, index_prefix, "friend_id")
        .filter("other_size < size OR other_size = size AND other_id < user_id")
        .filter(f"{max_overlap_sql} >= {overlap_ratio} * (size + other_size)")
        .select(
            *ordered_pair("user_id", "other_id"), F.expr("size + other_size AS ends")
        )
        .distinct()
    )


def _with_remaining_friend_counts(graph: FriendGraph) -> DataFrame:
    """Return the edges with the user's ``size``, ``signature`` and ``remaining`` friend count.

    ``remaining`` counts the friends ranked at or above this one by degree. A hub's friends aren't
    sorted: its size is used as an upper bound, which can only add candidates.
    """
    user_stats = graph.edges.groupBy("user_id").agg(
        F.expr("count(*) AS size"),
        F.expr("bit_or(shiftleft(1L, pmod(hash(friend_id), 64))) AS signature"),
    )
    enriched_edges = graph.attach_to_ends(
        graph.friendships.select(*PAIR_KEY), user_stats, "inner"
    )
    is_hub_sql = f"size > {graph.hubs.threshold}"
    rank_sql = (
        f"row_number() OVER (PARTITION BY user_id, if({is_hub_sql}, friend_id, NULL)"
        " ORDER BY friend_size DESC, friend_id DESC)"
    )
    return both_directions(enriched_edges, "size", "signature").selectExpr(
        "user_id",
        "friend_id",
        "size",
        "signature",
        f"if({is_hub_sql}, size, {rank_sql}) AS remaining",
    )
