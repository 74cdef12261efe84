"""Dense subgraphs by friend count (k-core) and by mutual friend count (k-truss).

Both are computed by iterative peeling, which ends in long cascades with few changes per pass.
Those passes read and write only the rows that they change.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.ids import ordered_pair
from kithnet.operators.components import component_labels
from kithnet.operators.graph import PAIR_KEY, FriendGraph
from kithnet.operators.triangles import mutual_counts, mutual_rows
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
from kithnet.plans.pruning import prune_by_keys
from kithnet.plans.relay import Send, relay
from kithnet.plans.sizes import max_broadcast_rows
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import (
    IterationCheckpointer,
    materialize,
    materialize_measured,
    scratch_path,
)
from kithnet.sources.merged_table import DELETED, MergedTable

# A cascade that lasts this many passes is assumed to be propagating along chains.
_PASSES_PER_CONTRACTION = 6

# Unless chains slow a cascade down, its update count halves within this many steps.
_STEPS_PER_CHECK = 9
_STEPS_PER_RECOUNT = 3

# At this fraction of weak edges, a full recount is cheaper than deleting triangles incrementally.
_RECOUNT_WEAK_FRACTION = 0.05

# This many triangles are cheap to look up by key, even with broadcast joins disabled.
_SMALL_TRIANGLE_COUNT = 128

_BOUND_DTYPE = [("core", "i4"), ("support", "i8")]
_CORE_UPDATE_DTYPE = [("was", "i4"), ("now", "i4")]

_USERS_SCHEMA = (
    "user_id bigint, inside array<bigint>, sets_left bigint, core_number bigint"
)
_SUPPORT_KEY = [*PAIR_KEY, "mutual_id"]


def core_numbers(graph: FriendGraph) -> DataFrame:
    """Return ``(user_id, friend_count, core_number)`` for each user with a friend.

    The core number is the largest k such that the user is in the k-core, whose members all have at
    least k friends inside it. All k-cores are peeled at once (Montresor, De Pellegrini and
    Miorandi, 2013). A user starts in every core up to their friend count, ``inside[k - 1]`` counts
    their friends still in the k-core, and the array ends at their highest core. While many users
    change, support is fully recounted; after that, only changed users send updates.

    Cheap steps on packed arrays run first and converge on most networks. Longer cascades
    continue in a table, where chains can be contracted.
    """
    graph = graph.saved()
    bounds, are_exact = _core_bounds(graph)
    if are_exact:
        return bounds
    table = _scratch_table(graph, _USERS_SCHEMA, ["user_id"])
    with relay(graph.edges, graph.hubs) as send:
        table.start_with(lambda: _recount_until_few_updates(send, bounds))
        changed = table.read()
        for version in count(1):
            demoted_users = changed.filter("sets_left > 0").drop("inside")
            if demoted_users.isEmpty():
                break
            removals = _exited_cores(send(demoted_users, few=True))
            if version % _PASSES_PER_CONTRACTION == 0:
                removals = removals.union(
                    _cascade_removals(graph, table.read(), demoted_users)
                )
            table.merge(
                version,
                lambda: _apply_support_losses(
                    table.read(), _aggregate_support_losses(removals)
                ),
            )
            changed = table.changes(version)
    return table.read().selectExpr(
        "user_id", "inside[0] AS friend_count", "core_number"
    )


def strong_tie_backbone(graph: FriendGraph, min_support: int = 3) -> DataFrame:
    """Find the largest subgraph whose edges each lie in at least ``min_support`` of its triangles.

    Returns ``(user_a, user_b, support_count)``. While many edges are weak (below ``min_support``),
    they are dropped and support is fully recounted. The remaining triangles are then stored once
    per edge. Each pass deletes the triangles on weak edges and recounts only their other edges.
    """
    if min_support < 1:
        raise ValueError("min_support must be positive")

    def count_support(triangles: DataFrame) -> DataFrame:
        return triangles.groupBy(*PAIR_KEY).agg(F.expr("count(*) AS support_count"))

    def lookup_triangles(edges: DataFrame) -> DataFrame:
        return graph.hubs.join(
            prune_by_keys(table.read(), edges, PAIR_KEY), edges, PAIR_KEY, "left_semi"
        )

    graph, is_backbone = _prune_weak_edges(graph, min_support)
    if is_backbone:
        return graph.friendships.withColumnRenamed("mutual_count", "support_count")
    table = _scratch_table(
        graph, ", ".join(f"{name} bigint" for name in _SUPPORT_KEY), _SUPPORT_KEY
    )
    table.start_with(lambda: mutual_rows(graph).filter("mutual_id IS NOT NULL"))
    candidates = table.read()
    checkpointer = IterationCheckpointer("weak-sides")
    while True:
        weak_edges, _ = checkpointer.advance(
            count_support(candidates).filter(f"support_count < {min_support}")
        )
        if weak_edges.isEmpty():
            return count_support(table.read())
        table.merge(
            table.next_version,
            lambda: _triangle_deletions(lookup_triangles(weak_edges)),
        )
        candidates = lookup_triangles(
            table.changes(table.version).select(*PAIR_KEY).distinct()
        )


def _scratch_table(graph: FriendGraph, schema: str, key: list[str]) -> MergedTable:
    spark = graph.friendships.sparkSession
    return MergedTable(spark, scratch_path(spark, "peeled"), schema, key, fold_every=4)


def _prune_weak_edges(graph: FriendGraph, min_support: int) -> tuple[FriendGraph, bool]:
    """Return a subgraph with ``mutual_count`` that contains the backbone, and whether it is exact.

    Few enough triangles remain on weak edges that they can be deleted without shuffling the rest.
    """
    strong_predicate = f"mutual_count >= {min_support}"
    while True:
        counts, metrics = materialize_measured(
            mutual_counts(graph),
            "support",
            weak=f"ifnull(avg(int(NOT {strong_predicate})), 0)",
            triangles=f"ifnull(sum(if({strong_predicate}, 0, mutual_count)), 0)",
        )
        max_triangles = max(max_broadcast_rows(counts) // 3, _SMALL_TRIANGLE_COUNT)
        if (
            metrics["weak"] < _RECOUNT_WEAK_FRACTION
            and metrics["triangles"] <= max_triangles
        ):
            return graph.with_friendships(counts), not metrics["weak"]
        graph = graph.with_friendships(counts.filter(strong_predicate))


def _triangle_deletions(triangles: DataFrame) -> DataFrame:
    """Build a tombstone for each triangle under each of its three edges."""
    stack_args = "user_a, user_b, mutual_id, user_a, mutual_id, user_b, user_b, mutual_id, user_a"
    return (
        triangles.selectExpr(f"stack(3, {stack_args}) AS (one, other, mutual_id)")
        .select(*ordered_pair("one", "other"), "mutual_id", F.lit(True).alias(DELETED))
        .distinct()
    )


def _core_bounds(graph: FriendGraph) -> tuple[DataFrame, bool]:
    """Return upper bounds in the :func:`core_numbers` schema, and whether they are known exact."""
    checkpointer = IterationCheckpointer("bounds")
    max_halvings = 0
    with in_blocks(graph.edges, graph.hubs) as blocks:
        messages = blocks.step(None, _init_core_bounds)
        for step in count(1):
            messages = blocks.step(messages, partial(_peel, step=step))
            if step % _STEPS_PER_CHECK != 1:
                continue
            messages, metrics = checkpointer.advance(
                messages, moved="bigint(ifnull(sum(figures[0]), 0))"
            )
            max_halvings = max_halvings or metrics["moved"].bit_length()
            if not metrics["moved"] or step > max_halvings * _STEPS_PER_CHECK:
                break
        schema = "user_id bigint, friend_count bigint, core_number bigint"
        return (
            materialize(blocks.rows(messages, _extract_bounds, schema), "bounds"),
            not metrics["moved"],
        )


def _init_core_bounds(block: Block, _: None) -> Iterator[Pack]:
    core = np.minimum(block.list_sizes, np.iinfo(np.int32).max).astype(np.int32)
    return _send_core_updates(block, core, core, block.list_sizes, everyone=True)


def _is_recount_step(step: int) -> bool:
    return step <= _STEPS_PER_CHECK or step % _STEPS_PER_RECOUNT == 1


def _peel(block: Block, mail: Mail, step: int) -> Iterator[Pack]:
    """Lower ``core`` for users whose ``support`` (friend count within that core) is too low.

    Between recounts only changes are received, so a demoted user's support is an upper bound.
    """
    bounds = mail.read(KEPT, _BOUND_DTYPE)
    updates = mail.read(FROM_FRIENDS, _CORE_UPDATE_DTYPE)
    hub_updates = mail.read(
        "moves", [("hub", "i8"), *_CORE_UPDATE_DTYPE, ("friends", "i8")]
    )
    active_edges = np.flatnonzero(updates["now"][block.slots])
    user_idx = np.concatenate(
        [
            block.receivers[active_edges],
            np.searchsorted(block.users, hub_updates["hub"]),
        ]
    )
    old, new = (
        np.append(updates[name][block.slots[active_edges]], hub_updates[name])
        for name, _ in _CORE_UPDATE_DTYPE
    )
    friend_counts = np.concatenate([np.ones_like(active_edges), hub_updates["friends"]])

    def count_friends(mask: np.ndarray) -> np.ndarray:
        return np.bincount(user_idx, friend_counts * mask, len(bounds)).astype(np.int64)

    core = bounds["core"].copy()
    if _is_recount_step(step):
        is_demoted = count_friends(new >= core[user_idx]) < core
        order = np.flatnonzero(is_demoted[user_idx])
        order = order[np.argsort((user_idx[order] << 32) - new[order])]
        totals = np.cumsum(friend_counts[order])
        running_support = (
            totals
            - (totals - friend_counts[order])[
                np.searchsorted(user_idx[order], user_idx[order])
            ]
        )
        core[is_demoted] = 0
        np.maximum.at(
            core,
            user_idx[order],
            np.minimum(new[order], running_support).astype(np.int32),
        )
        support = count_friends(new >= core[user_idx])
    else:
        support = bounds["support"] - count_friends(
            (new < core[user_idx]) & (core[user_idx] <= old)
        )
        is_demoted = support < core
        core = core - is_demoted
        support = np.where(is_demoted, block.list_sizes, support)
    return _send_core_updates(
        block, bounds["core"], core, support, everyone=_is_recount_step(step + 1)
    )


def _send_core_updates(
    block: Block,
    prev_core: np.ndarray,
    core: np.ndarray,
    support: np.ndarray,
    everyone: bool,
) -> Iterator[Pack]:
    """Send friends the changed cores, or all if ``everyone``. The rest are zeroed to compress well."""
    is_demoted = core < prev_core
    updates = records(
        was=prev_core * (is_demoted & (not everyone)),
        now=core * (is_demoted | everyone),
    )
    yield block.keep(records(core=core, support=support), is_demoted.sum())
    yield from block.to_friends(updates)
    update_fields = {
        name: updates[name][block.hub_senders] for name, _ in _CORE_UPDATE_DTYPE
    }
    hub_updates = records(
        hub=block.hubs, **update_fields, friends=np.ones_like(block.hubs)
    )
    hub_updates = tallied(hub_updates[hub_updates["now"] > 0])
    yield from block.to_owners("moves", hub_updates, hub_updates["hub"])


def _extract_bounds(block: Block, mail: Mail) -> dict:
    core = mail.read(KEPT, _BOUND_DTYPE)["core"].astype(np.int64)
    return {
        "user_id": block.users,
        "friend_count": block.list_sizes,
        "core_number": core,
    }


def _recount_until_few_updates(send: Send, users: DataFrame) -> DataFrame:
    checkpointer = IterationCheckpointer("cores")
    while True:
        users, metrics = checkpointer.advance(
            _update_core_numbers(_recount_support(send, users)),
            edges="ifnull(sum(inside[0]), 0)",
            notices="ifnull(sum(inside[0] * sets_left), 0)",
        )
        if metrics["notices"] <= metrics["edges"]:
            return users


def _recount_support(send: Send, users: DataFrame) -> DataFrame:
    """Return each user's ``core_number`` with a recomputed ``inside`` array.

    Friends are pre-aggregated by core number, so a hub sorts only the distinct values. Arrays
    stay short because a length of k requires k friends with k friends each.
    """
    window_spec = "OVER (PARTITION BY user_id ORDER BY core_number DESC)"
    repeat_expr = (
        "array_repeat(at_least, int(least(core_number, at_least) - next_lower))"
    )
    return (
        send(users.select("user_id", "core_number"))
        .groupBy("user_id", "core_number")
        .count()
        .selectExpr(
            "*",
            f"sum(count) {window_spec} AS at_least",
            f"lead(core_number, 1, 0) {window_spec} AS next_lower",
        )
        .filter("next_lower < at_least")
        .groupBy("user_id")
        .agg(
            F.expr(f"sort_array(flatten(collect_list({repeat_expr})), false) AS inside")
        )
        .join(users.select("user_id", "core_number").hint("merge"), "user_id")
    )


def _exited_cores(demoted_users: DataFrame) -> DataFrame:
    """Return ``(user_id, at)`` with the index in ``inside`` of each core that was just exited."""
    indices_expr = "sequence(core_number, core_number + sets_left - 1)"
    return demoted_users.selectExpr("user_id", f"explode({indices_expr}) AS at")


def _cascade_removals(
    graph: FriendGraph, users: DataFrame, demoted_users: DataFrame
) -> DataFrame:
    """Return ``(user_id, at)`` for users who must exit a core because ``demoted_users`` did.

    A user with exactly k friends in the k-core exits when any one of them does. A connected
    component of such users, such as a chain, can thus be removed at once instead of one by one.
    """
    critical_users = users.filter(
        "core_number > 1 AND element_at(inside, -1) = core_number"
    )
    critical_users = materialize(
        critical_users.selectExpr("user_id", "core_number - 1 AS at"), "tight"
    )
    nodes = critical_users.union(_exited_cores(demoted_users)).toDF(
        "friend_id", "scope"
    )
    links = graph.hubs.join(
        graph.hubs.join(graph.edges, critical_users, "user_id"), nodes, "friend_id"
    )
    links = links.filter("at = scope").selectExpr(
        "scope", "user_id AS one", "friend_id AS other"
    )
    components = component_labels(materialize(links, "links")).selectExpr(
        "node AS user_id", "scope AS at", "label"
    )
    removed_labels = (
        components.join(_exited_cores(demoted_users), ["user_id", "at"])
        .select("at", "label")
        .distinct()
    )
    removed_labels = materialize(removed_labels, "falling")
    return skew_join(components, removed_labels, ["at", "label"], "left_semi").select(
        "user_id", "at"
    )


def _aggregate_support_losses(removals: DataFrame) -> DataFrame:
    """Return ``(user_id, lost)``, where ``lost`` maps ``inside`` indices to lost friend counts."""
    grouped_counts = removals.groupBy("user_id", "at").count().groupBy("user_id")
    return grouped_counts.agg(
        F.expr("map_from_entries(collect_list(struct(at, count))) AS lost")
    )


def _apply_support_losses(users: DataFrame, losses: DataFrame) -> DataFrame:
    """Return updated rows for the users who lost a friend in one of their cores."""
    remaining_expr = "filter(transform(inside, (n, at) -> n - ifnull(lost[at], 0)), (n, at) -> n > at)"
    users_with_losses = prune_by_keys(users, losses, ["user_id"]).join(
        losses, "user_id"
    )
    affected = users_with_losses.filter("array_min(map_keys(lost)) < core_number")
    return _update_core_numbers(affected.withColumn("inside", F.expr(remaining_expr)))


def _update_core_numbers(users: DataFrame) -> DataFrame:
    return users.selectExpr(
        "user_id",
        "inside",
        "core_number - size(inside) AS sets_left",
        "bigint(size(inside)) AS core_number",
    )
