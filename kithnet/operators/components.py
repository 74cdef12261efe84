"""Connected components of the whole network and among each user's friends.

The graph is contracted until no edges remain. Each pass range-partitions the edges, finds local
components in every task, and links the labels of any node that appears in several tasks.
Range partitioning splits a hub's edges like any others. Representatives are chosen by random
priority, so even a long chain shrinks by a constant fraction per pass. Partitions are coalesced as
the edge count falls, since a task with only one edge makes no progress.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.operators.graph import FriendGraph
from kithnet.operators.triangles import triangles
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize, materialize_measured

LINKS_IN_MEMORY = 1_000_000

_LINKS_WORTH_A_TASK = 10_000
_NODE = ["scope", "node"]


def connected_groups(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, group_id, group_size)`` for every user with a profile or a friend.

    ``group_id`` is the smallest user id in the connected component.
    """
    links = graph.saved().friendships.selectExpr(
        "0L AS scope", "user_a AS one", "user_b AS other"
    )
    users = (
        component_labels(links)
        .selectExpr("node AS user_id", "label")
        .join(profiles.select("user_id"), "user_id", "full")
        .selectExpr("user_id", "ifnull(label, user_id) AS label")
    )
    return assign_group_ids(materialize(users, "labels"), "group")


def friend_circles(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, circle_id, circle_size)`` for the components among each user's friends.

    ``circle_id`` is the circle's smallest id. A triangle links two friends of each of its users.
    """
    graph = graph.saved()
    links = materialize(triangles(graph), "triangles").selectExpr(
        "stack(3, low, mid, top, mid, low, top, top, low, mid) AS (scope, one, other)"
    )
    self_links = graph.edges.selectExpr("user_id", "friend_id", "friend_id AS same")
    return (
        component_labels(links.union(self_links))
        .groupBy("scope", "label")
        .agg(F.expr("min(node) AS circle_id"), F.expr("count(*) AS circle_size"))
        .selectExpr("scope AS user_id", "circle_id", "circle_size")
    )


def assign_group_ids(labels: DataFrame, kind: str) -> DataFrame:
    """Map ``(user_id, label)`` to ``(user_id, <kind>_id, <kind>_size)`` using the min member id."""
    groups = labels.groupBy("label").agg(
        F.expr(f"min(user_id) AS {kind}_id"), F.expr(f"count(*) AS {kind}_size")
    )
    return skew_join(labels.select("user_id", "label"), groups, "label", "inner").drop(
        "label"
    )


def component_labels(
    links: DataFrame, links_in_memory: int = LINKS_IN_MEMORY
) -> DataFrame:
    """Return ``(scope, node, label)`` for the endpoints of the ``(scope, one, other)`` links.

    Each scope is an independent graph. Each component is labelled with one of its node ids.
    """
    pass_labels = []
    sorted_links = links.orderBy("scope", "one", "other")
    while True:
        labeller = _make_local_labeller(
            seed=len(pass_labels), chunk_size=links_in_memory
        )
        node_labels = (
            sorted_links.mapInArrow(labeller, "scope bigint, node bigint, label bigint")
            .groupBy(*_NODE)
            .agg(F.expr("min(label) AS label"), F.expr("collect_set(label) AS labels"))
            .selectExpr(*_NODE, "label", "array_remove(labels, label) AS rivals")
        )
        node_labels, metrics = materialize_measured(
            node_labels, "contraction", open_links="sum(size(rivals))"
        )
        pass_labels.append(node_labels.drop("rivals"))
        if not metrics["open_links"]:
            break
        links = node_labels.selectExpr(
            "scope", "explode(rivals) AS one", "label AS other"
        ).distinct()
        num_partitions = 1 + metrics["open_links"] // _LINKS_WORTH_A_TASK
        sorted_links = links.orderBy("scope", "one", "other").coalesce(num_partitions)

    labels = pass_labels.pop()
    while pass_labels:
        final_labels = labels.toDF("scope", "label", "final")
        labels = skew_join(
            pass_labels.pop(), final_labels, ["scope", "label"]
        ).selectExpr(*_NODE, "ifnull(final, label) AS label")
        if pass_labels:
            labels = materialize(labels, "labels")
    return labels


def _make_local_labeller(
    seed: int, chunk_size: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that labels each edge chunk. As a closure it needs no import on executors."""

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        scope, src, dst = (column.to_numpy() for column in chunk.columns)
        scopes, scope_idx = np.unique(scope, return_inverse=True)
        ids, id_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
        nodes, endpoints = np.unique(
            np.tile(scope_idx, 2) * len(ids) + id_idx, return_inverse=True
        )
        node_ids = ids[nodes % len(ids)]

        # Ids must rank consistently across tasks, so the priority is a hash (the SplitMix64 mixer).
        priority = node_ids.astype(np.uint64) + np.uint64(
            seed * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            priority = (priority ^ priority >> np.uint64(shift)) * np.uint64(factor)
        order = np.argsort(priority)
        left, right = np.split(np.argsort(order)[endpoints], 2)

        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
        columns = [
            scopes[nodes[order] // len(ids)],
            node_ids[order],
            node_ids[order[parent]],
        ]
        return pa.record_batch(columns, names=["scope", "node", "label"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            pending = pa.Table.from_batches(
                [*(pending.to_batches() if pending else []), batch]
            )
            while pending.num_rows >= chunk_size:
                yield label_chunk(pending.slice(0, chunk_size))
                pending = pending.slice(chunk_size)
        if pending:
            yield label_chunk(pending)

    return label_partition
