"""Tests that the iterative graph algorithms match brute-force reference implementations."""

from itertools import combinations, pairwise
from random import Random

import pytest

from kithnet.operators import components, cores, distances, influence
from kithnet.queries import inputs
from tests import brute_force
from tests.helpers import make_df, make_graph, collect_sorted_rows
from tests.query_runs import NetworkFixture, submit_queries

EXACT_QUERIES = [
    "core_numbers",
    "influence_scores",
    "strong_tie_backbone",
    "degrees_of_separation",
    "connected_groups",
    "friend_circles",
]


@pytest.fixture(
    scope="module",
    params=[("spark", "small_dir"), ("crowded", "odd_dir")],
    ids="-".join,
)
def network(request):
    session, data_dir = map(request.getfixturevalue, request.param)
    with submit_queries(session, data_dir, EXACT_QUERIES) as results:
        yield NetworkFixture(data_dir, results)


def test_connected_groups(network):
    empty_adjacency = {
        user: set() for (user,) in network.select("user_id FROM user_profiles")
    }
    groups = brute_force.groups(empty_adjacency | network.friends)
    expected = sorted(
        (user, min(group), len(group)) for group in groups for user in group
    )
    assert network.result("connected_groups") == expected


def test_friend_circles(network):
    assert network.result("friend_circles") == brute_force.circles(network.friends)


def test_degrees_of_separation_default_to_highest_degree_source(network):
    friends = network.friends
    source = min(friends, key=lambda user: (-len(friends[user]), user))
    assert network.result("degrees_of_separation") == brute_force.degrees_of_separation(
        friends, source
    )


def test_core_numbers(network):
    core_numbers = brute_force.core_numbers(network.friends)
    expected = sorted(
        (user, len(network.friends[user]), k) for user, k in core_numbers.items()
    )
    assert network.result("core_numbers") == expected


def test_strong_tie_backbone(network):
    expected = brute_force.k_truss(network.friends, 3)
    assert expected and network.result("strong_tie_backbone") == expected


def test_influence_scores_are_within_one_percent(network):
    entries = network.select(
        "user_id, friend_id FROM entries WHERE user_id <> friend_id"
    )
    scores = dict(network.result("influence_scores"))
    assert scores == pytest.approx(brute_force.pagerank(entries), rel=0.01)


def test_influence_scores_converge_on_directed_cycles(spark):
    entries = [(1, 2), (2, 3), (3, 4), (4, 1), (5, 1), (5, 6)]
    scores = dict(
        collect_sorted_rows(
            influence.influence_scores(make_df(spark, "friend_links", entries))
        )
    )
    assert scores == pytest.approx(brute_force.pagerank(entries), rel=0.01)


def test_component_labels_merge_long_chains_across_small_chunks(skewed):
    random_ids = Random(1).sample(range(10**6), 400)
    links = [(0, *edge) for edge in pairwise(range(400))]
    links += [
        (1, *edge)
        for chain in (random_ids[:300], random_ids[300:])
        for edge in pairwise(chain)
    ]
    links = skewed.createDataFrame(links, "scope bigint, one bigint, other bigint")
    members = {}
    for scope, node, label in collect_sorted_rows(
        components.component_labels(links, links_in_memory=25)
    ):
        members.setdefault((scope, label), []).append(node)
    expected = [list(range(400)), sorted(random_ids[:300]), sorted(random_ids[300:])]
    assert sorted(members.values()) == sorted(expected)


def test_separation_from_explicit_or_unknown_source(spark):
    graph = make_graph(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (8, 9)]).saved()
    expected = [
        (1, 2, 2),
        (2, 1, 4),
        (3, 1, 4),
        (4, 0, None),
        (8, None, None),
        (9, None, None),
    ]
    assert (
        collect_sorted_rows(distances.degrees_of_separation(graph, source=4))
        == expected
    )
    assert {
        row[1:]
        for row in collect_sorted_rows(distances.degrees_of_separation(graph, 5))
    } == {(None, None)}


def test_backbone_is_empty_when_pruning_cascades_to_all_edges(spark):
    almost_clique = [pair for pair in combinations(range(5), 2) if pair != (0, 1)]
    assert (
        collect_sorted_rows(cores.strong_tie_backbone(make_graph(spark, almost_clique)))
        == []
    )


def test_broker_scores_are_exact_with_every_user_as_a_source(skewed, odd_dir):
    friends = NetworkFixture(odd_dir, {}).friends
    rows = collect_sorted_rows(
        distances.broker_scores(inputs.read_friend_graph(skewed, odd_dir), sources=1000)
    )
    assert {user: score for user, _, score, _ in rows} == pytest.approx(
        brute_force.betweenness(friends)
    )
    assert all(0 <= share <= 1 for *_, share in rows)
