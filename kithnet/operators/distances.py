"""Shortest paths in the friendship graph: single-source distances and betweenness centrality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.operators.components import connected_groups
from kithnet.operators.graph import FriendGraph
from kithnet.plans.ranking import top_rows_per_group
from kithnet.plans.relay import Send, relay
from kithnet.plans.staging import materialize, materialize_measured


def degrees_of_separation(
    graph: FriendGraph, source: int | None = None, max_hops: int | None = None
) -> DataFrame:
    """Run a breadth-first search from ``source``, by default the user with the most friends.

    Returns ``(user_id, hops, via_id)`` for each user with a friend. ``via_id`` is the smallest
    id among the friends one hop closer to ``source``. ``hops`` and ``via_id`` are null for users
    who are unreachable or beyond ``max_hops``. Each iteration materializes only its frontier.
    """
    graph = graph.saved()
    users = graph.friend_counts
    if source is None:
        start = users.orderBy(F.desc("friend_count"), "user_id").limit(1)
    else:
        start = users.filter(F.col("user_id") == source)
    frontier = start.selectExpr("user_id", "0 AS hops", "bigint(NULL) AS via_id")
    levels = [materialize(frontier, "level")]
    with relay(graph.edges, graph.hubs) as send:
        while max_hops is None or len(levels) <= max_hops:
            messages = send(levels[-1]).selectExpr(
                "user_id", "hops + 1 AS hops", "sender_id"
            )
            # Neighbours are at most one level apart, so only the last two levels can be revisited.
            frontier = (
                reduce(DataFrame.union, levels[-2:], messages)
                .groupBy("user_id")
                .agg(F.expr("min(hops) AS hops"), F.expr("min(sender_id) AS via_id"))
                .filter(f"hops = {len(levels)}")
            )
            frontier = materialize(frontier, "level")
            if frontier.isEmpty():
                break
            levels.append(frontier)
    return users.select("user_id").join(
        reduce(DataFrame.union, levels), "user_id", "left"
    )


def edges_with_depth(graph: FriendGraph, users: DataFrame) -> DataFrame:
    """Materialize ``(user_id, friend_id, depth)``, looking up the friend's depth in ``users``."""
    depths = users.selectExpr("user_id AS friend_id", "depth")
    edges = graph.hubs.join(graph.edges, depths, "friend_id")
    return materialize(edges.select("user_id", "friend_id", "depth"), "edges")


def broker_scores(
    graph: FriendGraph, sources: int = 32, relative_error: float = 0.15, seed: int = 0
) -> DataFrame:
    """Estimate betweenness centrality as ``(user_id, friend_count, broker_score, broker_share)``.

    ``broker_score`` sums, over all pairs of other users, the fraction of their shortest paths
    that pass through the user. ``broker_share`` normalizes it by the number of such pairs.

    Each iteration samples ``sources`` more users per connected component and searches from all
    of them at once. Sampling stops when the mean relative standard error of the top 100 scores is
    at most ``relative_error``. A component's scores are exact once all its users are sampled.

    A path credits only the users in its far part; the near part is credited from the opposite
    endpoint. This keeps the estimate unbiased and avoids overestimating users close to a source
    (Geisberger, Sanders and Schultes, 2008). A path is split at its component's *centre*, the
    user with the most friends, or at its midpoint if it bypasses the centre. Otherwise the few
    users between a source and a hub would be credited for all the hub's friends, and the sample
    size needed to average that out would grow with the graph.

    Paths beyond the centre are the same for all sources, so they are counted once. Each source's
    search is pruned wherever the path through the centre is shorter.
    """
    graph = graph.saved()
    users, metrics = materialize_measured(
        _bfs_from_centres(graph),
        "users",
        total="count(*)",
        most="max(group_size)",
        deep="max(depth)",
    )
    sources = min(sources, metrics["most"] or 1)
    random_order = [F.expr(f"xxhash64(user_id, {seed})"), "user_id"]
    totals = users.selectExpr("user_id", "0D AS credit", "0D AS squares")
    num_sampled = 0
    with relay(edges_with_depth(graph, users), graph.hubs) as send:
        while True:
            sample = top_rows_per_group(
                users, ["group_id"], random_order, num_sampled + sources
            )
            bypasses, max_hops = _find_bypass_paths(
                send, sample.filter(f"place > {num_sampled}"), users
            )
            batch_size_sql = f"least(group_size - {num_sampled}, {sources})"
            ends = _path_endpoints(
                bypasses, users.withColumn("drawn", F.expr(batch_size_sql))
            )
            credits = [
                _accumulate_dependencies(
                    send, ends, max(max_hops, metrics["deep"] or 1)
                ),
                _centre_dependencies(bypasses),
            ]
            num_sampled += sources
            scores = _scaled(
                reduce(DataFrame.union, credits, totals), users, num_sampled
            )
            scores = materialize(scores, "scores")
            top_scores = (
                scores.filter("broker_score > 0")
                .orderBy(F.desc("broker_score"))
                .limit(100)
            )
            if (
                top_scores.agg(F.expr("avg(error / broker_score)")).first()[0] or 0
            ) <= relative_error:
                break
            totals = scores.select(*totals.columns)
    pair_count = max((metrics["total"] - 1) * (metrics["total"] - 2) / 2, 1.0)
    return scores.selectExpr(
        "user_id",
        "friend_count",
        "broker_score",
        f"broker_score / {pair_count}D AS broker_share",
    )


def _scaled(credits: DataFrame, users: DataFrame, sources: int) -> DataFrame:
    """Extrapolate each user's sampled credits to a ``broker_score`` with a standard ``error``."""
    variance_sql = "greatest(squares - credit * credit / n, 0) / greatest(n - 1, 1)"
    return (
        credits.groupBy("user_id")
        .agg(F.expr("sum(credit) AS credit"), F.expr("sum(squares) AS squares"))
        .join(users, "user_id")
        .withColumn("n", F.expr(f"least(group_size, {sources})"))
        .selectExpr(
            "*",
            "credit * group_size / n AS broker_score",
            f"sqrt({variance_sql} * group_size * (group_size - n) / n) AS error",
        )
    )


def _bfs_from_centres(graph: FriendGraph) -> DataFrame:
    """Run a breadth-first search from the centre of each connected component.

    Returns each user with their ``centre_id``, their distance from it (``depth``) and the number
    of shortest paths to it (``centre_chains``).
    """
    components = connected_groups(graph, graph.friend_counts.limit(0))
    users = materialize(components.join(graph.friend_counts, "user_id"), "members")
    centres = users.groupBy("group_id").agg(
        F.expr("max(struct(friend_count, user_id)).user_id AS user_id")
    )
    with relay(graph.edges, graph.hubs) as send:
        levels = _count_shortest_paths(
            send, centres.selectExpr("user_id", "user_id AS centre_id")
        )
    visited = reduce(DataFrame.union, levels).selectExpr(
        "user_id", "centre_id", "hops AS depth", "chains AS centre_chains"
    )
    return users.join(visited.hint("merge"), "user_id")


def _count_shortest_paths(
    send: Send, start: DataFrame, predicate: str = "true"
) -> list[DataFrame]:
    """Return one DataFrame per BFS level (``hops``), with shortest-path counts in ``chains``.

    Columns of ``start`` other than ``user_id`` identify the search. Every step must satisfy
    ``predicate``.
    """
    levels = [materialize(start.selectExpr("*", "0 AS hops", "1D AS chains"), "chains")]
    while True:
        messages = (
            send(levels[-1]).withColumn("hops", F.expr("hops + 1")).filter(predicate)
        )
        frontier = (
            reduce(DataFrame.union, levels[-2:], messages.select(*levels[0].columns))
            .groupBy(*start.columns)
            .agg(F.expr("min(hops) AS hops"), F.expr("sum(chains) AS chains"))
            .filter(f"hops = {len(levels)}")
        )
        frontier = materialize(frontier, "chains")
        if frontier.isEmpty():
            return levels
        levels.append(frontier)


def _find_bypass_paths(
    send: Send, sources: DataFrame, users: DataFrame
) -> tuple[DataFrame, int]:
    """Count the shortest paths from each source that bypass the centre.

    Returns the users reached, with path counts in ``chains``, and the maximum hop count.
    ``worth`` is one path's fraction of all shortest paths between the source and the user,
    including those through the centre.
    """
    start = sources.filter("depth > 0").selectExpr(
        "user_id",
        "user_id AS source_id",
        "depth AS source_depth",
        "centre_chains AS source_chains",
    )
    levels = _count_shortest_paths(
        send, start, "depth > 0 AND hops <= source_depth + depth"
    )
    centre_paths_sql = (
        "if(hops = source_depth + depth, source_chains * centre_chains, 0)"
    )
    visited = reduce(DataFrame.union, levels).join(users.hint("merge"), "user_id")
    output_cols = ["user_id", "source_id", "hops", "chains", "centre_id", "group_size"]
    visited = visited.selectExpr(
        *output_cols, f"1 / (chains + {centre_paths_sql}) AS worth"
    )
    return materialize(visited, "bypasses"), len(levels) - 1


def _path_endpoints(bypasses: DataFrame, users: DataFrame) -> DataFrame:
    """Union ``bypasses`` with the paths from the centres, which have a null ``source_id``.

    Paths from a centre carry the weight of the ``drawn`` sources that bypasses do not account
    for. Each source contributes at most ``ceiling`` per path.
    """
    bypass_weights = bypasses.groupBy("user_id").agg(
        F.expr("sum(chains * worth) AS bypassed")
    )
    centre_paths = (
        users.filter("depth > 0 AND drawn > 0")
        .join(bypass_weights, "user_id", "left")
        .selectExpr(
            "user_id",
            "bigint(NULL) AS source_id",
            "depth AS hops",
            "centre_chains AS chains",
            "greatest(drawn - ifnull(bypassed, 0), 0) / centre_chains AS worth",
            "1 / centre_chains AS ceiling",
        )
    )
    return materialize(
        centre_paths.union(bypasses.selectExpr(*centre_paths.columns[:-1], "0D")),
        "ends",
    )


def _accumulate_dependencies(send: Send, ends: DataFrame, max_hops: int) -> DataFrame:
    """Propagate dependencies backwards from ``ends``, returning ``(user_id, credit, squares)``.

    ``credit`` is the sum of the per-source contributions, and ``squares`` their sum of squares.
    Contributions through the centre are only known in aggregate, so ``squares`` assumes the
    worst-case variance and never understates the error. ``one``, ``two`` and ``more`` hold the
    weight a path to the user gains from continuing for one, two, or three or more hops.
    """
    key_cols = ["user_id", "source_id"]
    weight_cols = ["one", "two", "more", "most"]
    sum_exprs = [F.expr(f"ifnull(sum({name}), 0) AS {name}") for name in weight_cols]
    message_exprs = [
        "worth AS one",
        "one AS two",
        "two + more AS more",
        "ceiling + most AS most",
    ]
    level = ends.filter(f"hops = {max_hops}").selectExpr(
        "*", *(f"0D AS {name}" for name in weight_cols)
    )
    credits = [
        level.limit(0).selectExpr("user_id", "0D AS own", "0D AS through", "0D AS most")
    ]
    for hops in range(max_hops - 1, 0, -1):
        messages = send(level.selectExpr(*key_cols, *message_exprs))
        messages = messages.filter(f"source_id IS NOT NULL OR depth = {hops}").select(
            *key_cols, *weight_cols
        )
        level = (
            ends.filter(f"hops = {hops}")
            .unionByName(messages, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                *(F.max(name).alias(name) for name in ("chains", "worth", "ceiling")),
                *sum_exprs,
            )
            .filter("chains IS NOT NULL")
        )
        level = materialize(level, "credits")
        far_half_sql = " + ".join(
            f"{_far_half_weight(hops, steps)}D * {name}"
            for steps, name in enumerate(weight_cols[:3], 1)
        )
        credits.append(
            level.filter("one + two + more + most > 0").selectExpr(
                "user_id",
                f"if(source_id IS NULL, 0, chains * ({far_half_sql}))",
                "if(source_id IS NULL, chains * (one + two + more), 0)",
                "chains * most",
            )
        )
    return (
        reduce(DataFrame.union, credits)
        .groupBy("user_id")
        .agg(
            F.expr("sum(own + through) AS credit"),
            F.expr("sum(own * own) + max(most) * sum(2 * own + through) AS squares"),
        )
    )


def _centre_dependencies(bypasses: DataFrame) -> DataFrame:
    """Return ``(user_id, credit, squares)`` for centres; each path endpoint contributes half."""
    credit_sql = "greatest(max(group_size) - 1 - sum(chains * worth), 0) / 2 AS credit"
    return (
        bypasses.groupBy("centre_id", "source_id")
        .agg(F.expr(credit_sql))
        .groupBy(F.expr("centre_id AS user_id"))
        .agg(F.expr("sum(credit) AS credit"), F.expr("sum(credit * credit) AS squares"))
    )


def _far_half_weight(hops_from_source: int, hops_to_target: int) -> float:
    """Return a user's weight on a path; the weights for the two directions sum to 1.

    Distances are capped at three hops.
    """
    hop_diff = min(hops_from_source, 3) - min(hops_to_target, 3)
    return 0.5 if hop_diff == 0 else float(hop_diff > 0)
