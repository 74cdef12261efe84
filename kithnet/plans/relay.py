"""Iterative message passing over a fixed set of edges.

The edges are salted, shuffled and sorted once and then cached, so each iteration shuffles only
the per-user values and the aggregated results. The cache is recomputed from its lineage if an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kithnet.plans.pruning import prune_by_keys
from kithnet.plans.sizes import estimate_shuffle_partitions
from kithnet.plans.skew import SALT, Hubs

Send = Callable[..., DataFrame]


@contextmanager
def relay(edges: DataFrame, hubs: Hubs) -> Iterator[Send]:
    """Yield a function that sends rows keyed by ``user_id`` from each user to their friends.

    Its result contains the receiver as ``user_id``, the ``sender_id``, and the remaining columns
    of the input and ``edges``. Results must be materialized before the context exits. With
    ``few=True``, the sender ids are collected first so that other users' edges can be pruned.
    """
    join_keys = ["sender_id", SALT]
    routes = edges.withColumnsRenamed({"user_id": "sender_id", "friend_id": "user_id"})
    routes = hubs.deal(routes, ["sender_id"], spread="user_id")
    routes = (
        routes.repartition(estimate_shuffle_partitions(edges), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def send(messages: DataFrame, few: bool = False) -> DataFrame:
        messages = messages.withColumnRenamed("user_id", "sender_id")
        active_routes = (
            prune_by_keys(routes, messages, ["sender_id"]) if few else routes
        )
        return active_routes.join(
            hubs.copy(messages, ["sender_id"]).hint("merge"), join_keys
        ).drop(SALT)

    try:
        # Populate the cache before any join is planned, or Spark will shuffle it again.
        routes.count()
        yield send
    finally:
        routes.unpersist()
