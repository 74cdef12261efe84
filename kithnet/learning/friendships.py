"""Link prediction for friendship formation and removal.

The change log supplies only the labels. To prevent leakage, features come from the graph and
profiles that predate the log, and the labels of held-out pairs are excluded from training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kithnet.functions.dates import birth_year
from kithnet.functions.ids import ordered_pair
from kithnet.learning.models import held_out, with_probability
from kithnet.operators.graph import ENTRY_KEY, PAIR_KEY, FriendGraph
from kithnet.operators.pairs import describe_pairs
from kithnet.operators.requests import requested_pairs
from kithnet.operators.triangles import mutual_counts
from kithnet.plans.staging import materialize

PAIR_FEATURES = (
    "mutual_count > 0",
    "mutual_count > 1",
    "log1p(mutual_count)",
    "try_divide(mutual_count, friend_count_a + friend_count_b - mutual_count)",
    "log1p(least(friend_count_a, friend_count_b))",
    "log1p(greatest(friend_count_a, friend_count_b))",
    "friend_count_a IS NULL OR friend_count_b IS NULL",
    "state_a = state_b",
    "state_a <> state_b",
    "log1p(least(abs(born_a - born_b), 60)) * int(born_a - born_b IS NOT NULL)",
    "born_a - born_b IS NULL",
)


def predict_friendships(
    graph: FriendGraph, profiles: DataFrame, requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``(user_a, user_b, befriended, held_out, score)`` for non-friends with a request.

    A pair is labelled ``befriended`` if both users add each other at some point.
    """
    graph = graph.saved()
    pairs = describe_pairs(graph, requested_pairs(requests)).filter("NOT are_friends")
    befriended = FriendGraph.from_links(
        changes.filter("change_kind = 'add'")
    ).friendships
    return _score_pairs(graph, profiles, pairs, befriended, "befriended")


def predict_unfriending(
    graph: FriendGraph, profiles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``(user_a, user_b, unfriended, held_out, score)`` for every friendship.

    A pair is labelled ``unfriended`` if either user ever removes the other, even if the removal
    is later reverted.
    """
    graph = graph.saved()
    removals = changes.filter("change_kind = 'remove' AND user_id <> friend_id")
    unfriended = removals.select(*ordered_pair(*ENTRY_KEY)).distinct()
    return _score_pairs(graph, profiles, mutual_counts(graph), unfriended, "unfriended")


def _score_pairs(
    graph: FriendGraph,
    profiles: DataFrame,
    pairs: DataFrame,
    positives: DataFrame,
    label_col: str,
) -> DataFrame:
    demographics = profiles.select(
        "user_id", "state", birth_year("birth_date").alias("born")
    )
    users = materialize(
        graph.friend_counts.join(demographics, "user_id", "full"), "users"
    )
    labelled = pairs.join(
        positives.selectExpr(*PAIR_KEY, "true AS happened"), PAIR_KEY, "left"
    ).selectExpr(
        *pairs.columns,
        f"happened IS NOT NULL AS {label_col}",
        f"{held_out('user_b')} AS held_out",
    )
    examples = graph.attach_to_ends(labelled, users)
    scored = with_probability(
        examples, PAIR_FEATURES, f"if(held_out, NULL, {label_col})"
    )
    return scored.select(*PAIR_KEY, label_col, "held_out", "score")
