"""Approximations of metrics that are too expensive to compute exactly on a very large graph."""

from __future__ import annotations

from itertools import accumulate
from math import sqrt

from pyspark.sql import DataFrame

from kithnet.operators.graph import FriendGraph
from kithnet.operators.sketches import ball_sizes
from kithnet.operators.triangles import close_wedges, forward_lists, open_wedges
from kithnet.plans.blocks import in_blocks
from kithnet.plans.staging import materialize, materialize_measured

# 2 ** 10 sketch registers give a standard error of 3.3%.
SKETCH_BITS = 10


def reach_estimates(
    graph: FriendGraph, hops: int = 3, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of other users within ``hops`` of each user.

    Returns ``(user_id, friend_count, reach_estimate)``.
    """
    select_exprs = ["user_id", "friend_count", f"{_reach_sql(hops)} AS reach_estimate"]
    return _select_from_ball_sizes(graph, hops, sketch_bits, select_exprs)


def separation_curve(
    graph: FriendGraph, max_hops: int = 6, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of user pairs within each distance up to ``max_hops``.

    Returns ``(hops, pair_estimate, possible_pairs)``.
    """
    sum_exprs = [
        f"ifnull(sum({_reach_sql(hops)}), 0) AS reached_{hops}"
        for hops in range(1, max_hops + 1)
    ]
    user_count, *totals = _select_from_ball_sizes(
        graph, max_hops, sketch_bits, ["count(*) AS users", *sum_exprs]
    ).first()
    max_pairs = user_count * (user_count - 1) // 2
    estimates = accumulate((min(total // 2, max_pairs) for total in totals), max)
    stack_args = ", ".join(
        f"{hops}, {pair_count}L" for hops, pair_count in enumerate(estimates, start=1)
    )
    return graph.friendships.sparkSession.sql(
        f"SELECT stack({max_hops}, {stack_args}) AS (hops, pair_estimate), {max_pairs}L AS possible_pairs"
    )


def triangle_estimate(
    graph: FriendGraph,
    relative_error: float = 0.01,
    initial_fraction: float = 2**-8,
    seed: int = 0,
) -> DataFrame:
    """Estimate the triangle count by edge sampling.

    Returns a single row: ``(friendship_count, triangle_estimate, mean_mutual_estimate)``.

    Each triangle is assigned to one of its edges and counted if that edge is sampled. The
    sampling fraction starts at ``initial_fraction`` and grows until the relative standard error
    measured on the sample is within ``relative_error``, regardless of graph size.
    """
    adjacency, metrics = materialize_measured(
        forward_lists(graph), "forward-lists", friendships="ifnull(sum(size(ids)), 0)"
    )
    fraction = initial_fraction
    while True:
        uniform_sql = f"shiftrightunsigned(xxhash64(low, mid, {seed}), 11) / pow(2, 53)"
        closed_wedges = close_wedges(
            graph,
            open_wedges(adjacency).filter(f"{uniform_sql} < {fraction}D"),
            adjacency,
        )
        total, sum_squares = (
            closed_wedges.filter("tops IS NOT NULL")
            .selectExpr(
                "ifnull(sum(size(tops)), 0)", "ifnull(sum(pow(size(tops), 2)), 0)"
            )
            .first()
        )
        if (
            fraction == 1
            or total
            and sqrt((1 - fraction) * sum_squares) <= relative_error * total
        ):
            break
        # Estimate from this sample the smallest fraction that would meet the error target.
        min_fraction = (
            1 / (1 + (relative_error * total) ** 2 / (fraction * sum_squares))
            if total
            else 8 * fraction
        )
        fraction = min(1.0, 1.25 * max(min_fraction, fraction))
    return graph.friendships.sparkSession.sql(
        f"SELECT {metrics['friendships']}L AS friendship_count,"
        f" {int(total / fraction + 0.5)}L AS triangle_estimate,"
        " try_divide(3 * triangle_estimate, friendship_count) AS mean_mutual_estimate"
    )


def _reach_sql(hops: int) -> str:
    return f"greatest(size_{hops} - 1, friend_count)"


def _select_from_ball_sizes(
    graph: FriendGraph, max_hops: int, bits: int, select_exprs: list[str]
) -> DataFrame:
    """Materialize ``select_exprs`` evaluated over every user's ball sizes for 1 to ``max_hops``.

    A user's h-hop sketch is the union of their own and their friends' (h - 1)-hop sketches
    (HyperANF: Boldi, Rosa and Vigna, 2011). Sketches have a bounded size, and those sent to a hub
    are pre-aggregated, so a hub's cost is linear in its row count. A friend is sent only the
    registers they would not already receive from the highest-degree user's neighbourhood.
    """
    if max_hops < 1:
        raise ValueError("the number of hops must be positive")
    graph = graph.saved()
    with in_blocks(graph.edges, graph.hubs) as blocks:
        return materialize(
            ball_sizes(blocks, max_hops, bits).selectExpr(*select_exprs), "reach"
        )
