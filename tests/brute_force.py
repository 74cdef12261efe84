"""Single-machine reference implementations of the graph algorithms, to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Friends = dict[int, set[int]]


def build_adjacency(friendships: Iterable[tuple[int, int]]) -> Friends:
    friends = defaultdict(set)
    for a, b in friendships:
        friends[a].add(b)
        friends[b].add(a)
    return dict(friends)


def distances(friends: Friends, source: int) -> dict[int, int]:
    """Return the hop count from ``source`` to each reachable user, in breadth-first order."""
    hops, frontier, depth = {}, {source}, 0
    while frontier:
        hops.update(dict.fromkeys(frontier, depth))
        frontier, depth = (
            set().union(*(friends[user] for user in frontier)) - hops.keys(),
            depth + 1,
        )
    return hops


def groups(friends: Friends) -> list[set[int]]:
    components, unvisited = [], set(friends)
    while unvisited:
        components.append(set(distances(friends, unvisited.pop())))
        unvisited -= components[-1]
    return components


def circles(friends: Friends) -> list[tuple[int, int, int]]:
    return sorted(
        (user, min(circle), len(circle))
        for user, neighbours in friends.items()
        for circle in groups(
            {friend: friends[friend] & neighbours for friend in neighbours}
        )
    )


def degrees_of_separation(friends: Friends, source: int) -> list[tuple]:
    hops = distances(friends, source)

    def find_predecessor(user: int) -> int | None:
        return (
            min(f for f in friends[user] if hops[f] < hops[user])
            if hops.get(user)
            else None
        )

    return [(user, hops.get(user), find_predecessor(user)) for user in sorted(friends)]


def core_numbers(friends: Friends) -> dict[int, int]:
    cores, members, k = {}, set(friends), 1
    while members:
        while low_degree_users := {
            user for user in members if len(friends[user] & members) < k
        }:
            members -= low_degree_users
        cores.update(dict.fromkeys(members, k))
        k += 1
    return cores


def mutual_counts(friends: Friends) -> list[tuple[int, int, int]]:
    pairs = ((a, b) for a in friends for b in friends[a] if a < b)
    return sorted((a, b, len(friends[a] & friends[b])) for a, b in pairs)


def k_truss(friends: Friends, min_support: int) -> list[tuple[int, int, int]]:
    while True:
        counts = mutual_counts(friends)
        supported_edges = [(a, b) for a, b, support in counts if support >= min_support]
        if len(supported_edges) == len(counts):
            return counts
        friends = build_adjacency(supported_edges)


def suggestions(
    friends: Friends, k: int, min_mutual: int
) -> list[tuple[int, int, int, int]]:
    rows = []
    for user in sorted(friends):
        counts = Counter(other for friend in friends[user] for other in friends[friend])
        candidates = counts.keys() - friends[user] - {user}
        ranked = sorted(
            (-counts[other], other)
            for other in candidates
            if counts[other] >= min_mutual
        )
        rows += [
            (user, rank, other, -n)
            for rank, (n, other) in enumerate(ranked[:k], start=1)
        ]
    return rows


def betweenness(friends: Friends) -> dict[int, float]:
    scores = dict.fromkeys(friends, 0.0)
    for source in friends:
        hops = distances(friends, source)
        predecessors = {
            user: [f for f in friends[user] if hops[f] < hops[user]] for user in hops
        }
        n_paths, dependency = {}, dict.fromkeys(hops, 0.0)
        for user in hops:
            n_paths[user] = sum(n_paths[friend] for friend in predecessors[user]) or 1
        for user in reversed(hops):
            for friend in predecessors[user]:
                dependency[friend] += (
                    n_paths[friend] / n_paths[user] * (1 + dependency[user])
                )
            scores[user] += dependency[user] / 2 if user != source else 0
    return scores


def betweenness_vectorized(friends: Friends) -> dict[int, float]:
    """Compute :func:`betweenness` on NumPy edge arrays, fast enough for thousands of users."""
    edges = np.array([(user, friend) for user in friends for friend in friends[user]])
    ids, endpoints = np.unique(edges, return_inverse=True)
    src, dst = endpoints.reshape(-1, 2).T
    scores = np.zeros(len(ids))
    for source in range(len(ids)):
        n_paths = frontier = (np.arange(len(ids)) == source).astype(float)
        level_edges, remaining, dependency = [], (src, dst), np.zeros(len(ids))
        while frontier.any():
            remaining = [nodes[n_paths[remaining[1]] == 0] for nodes in remaining]
            level_edges.append(
                [nodes[frontier[remaining[0]] > 0] for nodes in remaining]
            )
            frontier = np.bincount(
                level_edges[-1][1], frontier[level_edges[-1][0]], len(ids)
            )
            n_paths = n_paths + frontier
        for parent, child in reversed(level_edges[1:]):
            dependency += np.bincount(
                parent,
                n_paths[parent] / n_paths[child] * (1 + dependency[child]),
                len(ids),
            )
        scores += dependency / 2
    return dict(zip(ids.tolist(), scores.tolist()))


def pagerank(edges: Iterable[tuple[int, int]]) -> dict[int, float]:
    ids, endpoints = np.unique(np.array(sorted(set(edges))), return_inverse=True)
    src, dst = endpoints.reshape(-1, 2).T
    out_degrees = np.bincount(src, minlength=len(ids))
    scores = np.ones(len(ids))
    for _ in range(200):
        contributions = np.bincount(dst, scores[src] / out_degrees[src], len(ids))
        scores = 0.15 + 0.85 * (
            contributions + scores[out_degrees == 0].sum() / len(ids)
        )
    return dict(zip(ids.tolist(), scores.tolist()))


def modularity(friends: Friends, community: dict[int, int]) -> float:
    label_pairs = [
        (community[user], community[friend])
        for user in friends
        for friend in friends[user]
    ]
    degree_sums = Counter(src for src, _ in label_pairs)
    n_internal = sum(src == dst for src, dst in label_pairs)
    return n_internal / len(label_pairs) - sum(
        (count / len(label_pairs)) ** 2 for count in degree_sums.values()
    )


def area_under_curve(scores: Iterable[float], labels: Iterable[bool]) -> float:
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))
