"""Test that approximate queries stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from kithnet.errors import NotConvergedError
from kithnet.operators import communities, distances, estimates
from kithnet.queries import inputs
from tests import brute_force
from tests.helpers import make_graph, collect_sorted_rows
from tests.query_runs import NetworkFixture, submit_queries

APPROX_QUERIES = [
    "approx_broker_scores",
    "friend_communities",
    "approx_separation_curve",
    "approx_three_hop_reach",
    "approx_triangle_count",
    "approx_state_reach",
]


@pytest.fixture(scope="module")
def network(spark, medium_dir):
    with submit_queries(spark, medium_dir, APPROX_QUERIES) as futures:
        yield NetworkFixture(medium_dir, futures)


@pytest.fixture(scope="module")
def reach(network):
    """Count the other users each user can reach within 1 to 6 hops, using ints as bitsets."""
    reachable = {user: 1 << index for index, user in enumerate(network.friends)}
    counts_by_hops = {}
    for hops in range(1, 7):
        expanded = dict(reachable)
        for user, friends in network.friends.items():
            for friend in friends:
                expanded[user] |= reachable[friend]
        reachable = expanded
        counts_by_hops[hops] = {
            user: bitset.bit_count() - 1 for user, bitset in reachable.items()
        }
    return counts_by_hops


def test_three_hop_reach(network, reach):
    rows = network.result("approx_three_hop_reach")
    assert {user: degree for user, degree, _ in rows} == reach[1]
    assert all(estimate >= degree for _, degree, estimate in rows)
    within_tolerance = [
        abs(n - reach[3][user]) <= max(2, 0.15 * reach[3][user]) for user, _, n in rows
    ]
    assert np.mean(within_tolerance) >= 0.95


def test_separation_curve(network, reach):
    num_users = len(network.friends)
    rows = network.result("approx_separation_curve")
    assert rows == [
        (
            hops,
            pytest.approx(sum(counts.values()) / 2, rel=0.15),
            num_users * (num_users - 1) // 2,
        )
        for hops, counts in reach.items()
    ]
    assert [row[1] for row in rows] == sorted(row[1] for row in rows)
    assert rows[-1][1] <= rows[-1][2]


def test_triangle_count_sampling_meets_relative_error(spark, medium_dir, network):
    counts = [count for *_, count in brute_force.mutual_counts(network.friends)]
    exact = (len(counts), sum(counts) // 3, pytest.approx(np.mean(counts)))
    graph = inputs.read_friend_graph(spark, medium_dir)
    assert collect_sorted_rows(
        estimates.triangle_estimate(graph, relative_error=0)
    ) == [exact]

    [sampled] = network.result("approx_triangle_count")
    assert sampled[0] == exact[0] and sampled[2] == pytest.approx(
        3 * sampled[1] / exact[0]
    )
    assert sampled[1] != exact[1] and sampled[1] == pytest.approx(exact[1], rel=0.03)


def test_state_reach(network):
    exact = network.select(
        "state, count(DISTINCT user_id), count(DISTINCT friend_id) FROM user_profiles"
        " LEFT JOIN entries USING (user_id) WHERE state IS NOT NULL GROUP BY state"
    )
    assert network.result("approx_state_reach") == [
        (state, resident_count, pytest.approx(friend_count, rel=0.05, abs=2))
        for state, resident_count, friend_count in exact
    ]


def test_broker_scores_sum_to_intermediate_nodes_on_shortest_paths(network, reach):
    rows = network.result("approx_broker_scores")
    cumulative_pairs = [0] + [sum(counts.values()) / 2 for counts in reach.values()]
    expected_total = sum(
        (hops - 1) * (cumulative_pairs[hops] - cumulative_pairs[hops - 1])
        for hops in reach
    )
    assert sum(score for _, _, score, _ in rows) == pytest.approx(
        expected_total, rel=0.15
    )
    assert max(rows, key=lambda row: row[2]) == max(rows, key=lambda row: row[1])
    assert all(score == 0 for _, degree, score, _ in rows if degree == 1)


def test_broker_scores_outperform_degree_baseline(spark, small_dir):
    def get_top_decile(scores):
        return set(sorted(scores, key=scores.get, reverse=True)[: len(scores) // 10])

    with submit_queries(spark, small_dir, ["approx_broker_scores"]) as futures:
        network = NetworkFixture(small_dir, futures)
        rows = network.result("approx_broker_scores")
    exact_top = get_top_decile(brute_force.betweenness(network.friends))
    top_by_degree, top_by_score = (
        get_top_decile({row[0]: row[index] for row in rows}) for index in (1, 2)
    )
    assert len(exact_top & top_by_score) >= 0.7 * len(exact_top)
    assert len(exact_top & top_by_score) > len(exact_top & top_by_degree)


def test_broker_scores_have_high_top_k_recall(network):
    exact = brute_force.betweenness_vectorized(network.friends)
    estimated = {
        user: score for user, _, score, _ in network.result("approx_broker_scores")
    }
    for k in (20, 100):
        exact_top, estimated_top = (
            set(sorted(scores, key=scores.get)[-k:]) for scores in (exact, estimated)
        )
        assert len(exact_top & estimated_top) >= 0.7 * k


def test_broker_scores_cover_every_connected_component(spark):
    star_edges = [
        (10 * star, 10 * star + leaf) for star in range(500) for leaf in range(1, 5)
    ]
    rows = collect_sorted_rows(distances.broker_scores(make_graph(spark, star_edges)))
    assert Counter((degree, score) for _, degree, score, _ in rows) == {
        (4, 6): 500,
        (1, 0): 2000,
    }


def test_community_detection_raises_when_not_converged(spark):
    graph = make_graph(spark, [(1, 2)])
    with pytest.raises(NotConvergedError):
        communities.friend_communities(graph, settled_share=1.1, patience=3)


def test_communities_have_high_modularity_and_stay_within_components(network):
    rows = network.result("friend_communities")
    labels = {user: label for user, label, _ in rows}
    assert len(rows) == len(labels) and labels.keys() == network.friends.keys()
    assert brute_force.modularity(network.friends, labels) >= 0.55
    sizes = Counter(labels.values())
    assert all(
        labels[label] == label <= user and size == sizes[label]
        for user, label, size in rows
    )
    for component in brute_force.groups(network.friends):
        assert {labels[user] for user in component} <= component


def test_community_summary_for_given_assignments(spark):
    friendships = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5)]
    members = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)]
    assignments_df = spark.createDataFrame(
        members, ["user_id", "community_id", "community_size"]
    )
    rows = collect_sorted_rows(
        communities.community_summary(make_graph(spark, friendships), assignments_df)
    )
    assert [row[:4] for row in rows] == [(1, 3, 3, 1), (4, 2, 1, 1)]
    labels = {user: label for user, label, _ in members}
    expected = brute_force.modularity(brute_force.build_adjacency(friendships), labels)
    assert sum(row[4] for row in rows) == pytest.approx(expected)
