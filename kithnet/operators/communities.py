"""Community detection by weighted label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.errors import NotConvergedError
from kithnet.functions.hashes import xxhash64
from kithnet.operators.components import assign_group_ids
from kithnet.operators.graph import PAIR_KEY, FriendGraph, both_directions
from kithnet.operators.packed_triangles import packed_mutual_counts
from kithnet.plans.blocks import (
    FROM_FRIENDS,
    KEPT,
    Block,
    Mail,
    Pack,
    in_blocks,
    records,
    tallied,
)
from kithnet.plans.staging import IterationCheckpointer, materialize

_STEPS_PER_CHECK = 3

# With fully synchronous updates, two friends could swap labels indefinitely.
_SKIP_UPDATE_ONE_IN = 4

_VOTER_DTYPE = [("label", "i8"), ("friend_count", "i8")]
_VOTE_DTYPE = [("user", "i8"), ("label", "i8"), ("weight", "i8")]


def friend_communities(
    graph: FriendGraph, settled_share: float = 0.97, patience: int = 30, seed: int = 0
) -> DataFrame:
    """Return ``(user_id, community_id, community_size)``; the id is the smallest member id.

    Users repeatedly adopt the label with the highest total weight among their friends, until
    ``settled_share`` of them already hold that label. A friend's weight rises with the mutual
    friend count and falls with their degree, so a hub's label can't dominate the network. Raises
    ``NotConvergedError`` if the converged fraction does not improve for ``patience`` steps.
    """
    with packed_mutual_counts(graph) as counts:
        graph = graph.with_friendships(counts).saved()
    checkpointer = IterationCheckpointer("communities")
    best_share = 0.0
    best_step = 0
    with in_blocks(
        both_directions(graph.friendships), graph.hubs, "1 + mutual_count"
    ) as blocks:
        messages = blocks.step(None, lambda block, _: _send_labels(block, block.users))
        for step in count(1):
            messages = blocks.step(messages, _count_votes)
            messages = blocks.step(messages, partial(_update_labels, draw=(seed, step)))
            if step % _STEPS_PER_CHECK:
                continue
            convergence_expr = "ifnull(sum(figures[0]) / sum(figures[1]), 1)"
            messages, metrics = checkpointer.advance(messages, settled=convergence_expr)
            if metrics["settled"] >= settled_share:
                labels = blocks.rows(
                    messages, _extract_labels, "user_id bigint, label bigint"
                )
                return assign_group_ids(materialize(labels, "labels"), "community")
            if metrics["settled"] > best_share:
                best_share, best_step = metrics["settled"], step
            elif step - best_step >= patience:
                raise NotConvergedError(
                    f"only {best_share:.1%} of users settled in {step} steps"
                )


def community_summary(graph: FriendGraph, communities: DataFrame) -> DataFrame:
    """Compute quality metrics per community from ``(user_id, community_id, community_size)``.

    Returns each community's size, internal and external friendship counts, and ``modularity``:
    the fraction of all friendships inside it, minus the fraction expected by chance. That
    column sums to the modularity of the whole clustering.
    """
    graph = graph.saved()
    total_degree = 2 * graph.friendships.count()
    members = communities.select("user_id", "community_id")
    labelled_edges = graph.attach_to_ends(
        graph.friendships.select(*PAIR_KEY), members, "inner"
    )
    sizes = communities.selectExpr("community_id", "NULL", "community_size", "false")
    return (
        both_directions(labelled_edges, "community_id")
        .selectExpr(
            "community_id", "friend_community_id", "NULL AS size", "true AS is_end"
        )
        .union(sizes)
        .groupBy("community_id")
        .agg(
            F.expr("max(size) AS community_size"),
            F.expr("count_if(community_id = friend_community_id) AS inside"),
            F.expr("count_if(is_end) AS ends"),
        )
        .filter("ends > 0")
        .selectExpr(
            "community_id",
            "community_size",
            "inside div 2 AS inside_friendships",
            "ends - inside AS outside_friendships",
            f"inside / {total_degree} - pow(ends / {total_degree}, 2) AS modularity",
        )
    )


def _send_labels(
    block: Block, labels: np.ndarray, num_converged: int = 0
) -> Iterator[Pack]:
    """Send each user's label to their friends. Votes for a hub are partitioned by label."""
    voters = records(label=labels, friend_count=block.list_sizes)
    yield block.keep(labels, num_converged, len(labels))
    yield from block.to_friends(voters)
    votes = _build_votes(block.hubs, voters[block.hub_senders], block.hub_weights)
    self_votes = np.delete(_self_votes(block, labels), block.receivers)
    votes = tallied(np.concatenate([votes, self_votes]))
    yield from block.to_owners("votes", votes, votes["label"])


def _count_votes(block: Block, mail: Mail) -> Iterator[Pack]:
    """Select each user's top label from the votes received by this block.

    The result is final for non-hub users, so it is stored as an XOR with the current label,
    which is usually zero. A hub's candidate labels are sent to the block that owns the hub.
    """
    labels = mail.read(KEPT, np.int64)
    voters = mail.read(FROM_FRIENDS, _VOTER_DTYPE)
    votes = _build_votes(
        block.users[block.receivers], voters[block.slots], block.weights
    )
    votes = np.concatenate(
        [votes, _self_votes(block, labels), mail.read("votes", _VOTE_DTYPE)]
    )
    top_votes = _select_top_votes(tallied(votes))
    non_hub_idx = np.flatnonzero(np.bincount(block.receivers))
    label_deltas = np.zeros_like(labels)
    is_final = np.isin(top_votes["user"], block.users[non_hub_idx], assume_unique=True)
    label_deltas[non_hub_idx] = top_votes["label"][is_final] ^ labels[non_hub_idx]
    yield block.keep(labels)
    yield block.keep(label_deltas, kind="moves")
    yield from block.to_owners(
        "winners", top_votes[~is_final], top_votes["user"][~is_final]
    )


def _update_labels(block: Block, mail: Mail, draw: tuple[int, int]) -> Iterator[Pack]:
    labels = mail.read(KEPT, np.int64)
    hub_votes = _select_top_votes(mail.read("winners", _VOTE_DTYPE))
    best_labels = labels ^ mail.read("moves", np.int64)
    best_labels[np.searchsorted(block.users, hub_votes["user"])] = hub_votes["label"]
    skip_update = xxhash64(block.users, *draw) % _SKIP_UPDATE_ONE_IN == 0
    return _send_labels(
        block,
        np.where(skip_update, labels, best_labels),
        np.count_nonzero(labels == best_labels),
    )


def _build_votes(
    users: np.ndarray, voters: np.ndarray, edge_weights: np.ndarray
) -> np.ndarray:
    # Integer sums are order-independent, so task retries are deterministic.
    weight = np.ceil(1e6 * edge_weights / np.sqrt(voters["friend_count"])).astype(
        np.int64
    )
    return records(user=users, label=voters["label"], weight=4 * weight)


def _self_votes(block: Block, labels: np.ndarray) -> np.ndarray:
    """Build votes for users' own labels that only break ties, even if a hub's is counted twice."""
    return records(user=block.users, label=labels, weight=np.ones_like(labels))


def _select_top_votes(votes: np.ndarray) -> np.ndarray:
    """Return each user's highest-weight vote, ordered by user id. Ties are broken by label hash."""
    users, user_idx = np.unique(votes["user"], return_inverse=True)
    for get_rank_key in (lambda: votes["weight"], lambda: xxhash64(votes["label"])):
        values = get_rank_key()
        max_values = np.full(len(users), np.iinfo(np.int64).min)
        np.maximum.at(max_values, user_idx, values)
        is_max = values == max_values[user_idx]
        votes, user_idx = votes[is_max], user_idx[is_max]
    return votes[np.unique(user_idx, return_index=True)[1]]


def _extract_labels(block: Block, mail: Mail) -> dict:
    return {"user_id": block.users, "label": mail.read(KEPT, np.int64)}
