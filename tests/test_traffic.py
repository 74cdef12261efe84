"""Tests that iterative algorithms and reports are correct and have low shuffle cost per edge."""

from random import Random

import numpy as np
import pytest
from kithnet.learning.embeddings import user_embeddings
from kithnet.operators import (
    communities,
    cores,
    distances,
    estimates,
    influence,
    two_hop,
)
from kithnet.operators.sharding import assign_shards
from kithnet.plans import sizes
from kithnet.plans.pruning import prune_by_keys_or_bitmap
from kithnet.plans.staging import materialize
from kithnet.sources import reports
from tests import brute_force
from tests.helpers import (
    measure_shuffle_bytes,
    make_graph,
    collect_sorted_rows,
    measure_shuffle_rows,
    new_session,
)

USERS, CIRCLE, HUB = 4000, 20, -1


@pytest.fixture(scope="module")
def friendships():
    """Edges within and between communities, plus a hub connected to every third user."""
    rng = Random(0)
    pairs = {(HUB, user) for user in range(0, USERS, 3)}
    for user in range(USERS):
        circle_start = user - user % CIRCLE
        for friend in [
            *rng.sample(range(circle_start, circle_start + CIRCLE), 4),
            rng.randrange(USERS),
        ]:
            pairs.add((min(user, friend), max(user, friend)))
    return sorted((a, b) for a, b in pairs if a != b)


@pytest.fixture(scope="module")
def friends(friendships):
    return brute_force.build_adjacency(friendships)


@pytest.fixture(scope="module")
def graph(spark, friendships):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    graph = make_graph(session, friendships).saved()
    assert graph.hubs.count == 1
    return graph


def measure_cost_per_edge(measure, graph, operator):
    """Run ``operator`` on ``graph`` and return its sorted rows and cost per directed edge."""
    rows = []
    cost = measure(
        graph.edges.sparkSession,
        lambda: rows.extend(collect_sorted_rows(operator(graph))),
    )
    return rows, cost / graph.edges.count()


def test_broker_scores_need_few_sources_despite_hub(graph, monkeypatch):
    original_scaled = distances._scaled

    def scale_with_source_check(credits, users, sources):
        assert sources <= 64
        return original_scaled(credits, users, sources)

    monkeypatch.setattr(distances, "_scaled", scale_with_source_check)
    tree_edges = [(user - 1 if user % 3 else HUB, user) for user in range(USERS - 1)]
    rows = collect_sorted_rows(
        distances.broker_scores(make_graph(graph.edges.sparkSession, tree_edges))
    )
    descendant_counts = {user: 2 - user % 3 for _, user in tree_edges}
    expected = {
        user: count * (USERS - 1 - count) for user, count in descendant_counts.items()
    }
    expected[HUB] = (USERS - 1) * (USERS - 4) / 2
    assert {user: score for user, _, score, _ in rows} == pytest.approx(
        expected, rel=0.15
    )


def count_reachable_users(friends, hops):
    bitsets = {user: 1 << index for index, user in enumerate(friends)}
    for _ in range(hops):
        next_bitsets = dict(bitsets)
        for user, neighbors in friends.items():
            for friend in neighbors:
                next_bitsets[user] |= bitsets[friend]
        bitsets = next_bitsets
    return {user: bitset.bit_count() - 1 for user, bitset in bitsets.items()}


def test_separation_curve_shuffles_few_registers_in_later_hops(graph, friends):
    rows, cost = measure_cost_per_edge(
        measure_shuffle_bytes, graph, estimates.separation_curve
    )
    expected = [
        sum(count_reachable_users(friends, hops).values()) / 2 for hops in range(1, 7)
    ]
    assert [pairs for _, pairs, _ in rows] == pytest.approx(expected, rel=0.15)
    assert cost < 700


def test_three_hop_reach_shuffles_sparse_sketches(graph, friends):
    rows, cost = measure_cost_per_edge(
        measure_shuffle_bytes, graph, estimates.reach_estimates
    )
    assert {user: n for user, _, n in rows} == pytest.approx(
        count_reachable_users(friends, 3), rel=0.15
    )
    assert cost < 250


def test_weak_ties_are_pruned_before_triangles_are_stored(graph, friends, monkeypatch):
    stored_counts = []
    original_start_with = cores.MergedTable.start_with

    def start_with_spy(table, rows):
        original_start_with(table, rows)
        stored_counts.append(table.read().count())

    monkeypatch.setattr(cores.MergedTable, "start_with", start_with_spy)
    assert collect_sorted_rows(
        cores.strong_tie_backbone(graph, 4)
    ) == brute_force.k_truss(friends, 4)
    assert (
        sum(stored_counts)
        < sum(count for *_, count in brute_force.mutual_counts(friends)) / 10
    )


def test_shard_assignment_avoids_per_iteration_edge_shuffle(graph, friends):
    rows, cost = measure_cost_per_edge(
        measure_shuffle_rows, graph, lambda graph: assign_shards(graph, 4)
    )
    shard_by_user = dict(rows)
    assert (
        np.mean(
            [shard_by_user[a] == shard_by_user[b] for a in friends for b in friends[a]]
        )
        > 0.6
    )
    assert cost < 6


def test_community_summary_avoids_per_iteration_edge_shuffle(graph, friends):
    def summarize_communities(graph):
        return communities.community_summary(
            graph, communities.friend_communities(graph)
        )

    rows, cost = measure_cost_per_edge(
        measure_shuffle_rows, graph, summarize_communities
    )
    assert (
        sum(row[1] for row in rows) == len(friends)
        and sum(row[4] for row in rows) > 0.5
    )
    assert cost < 6


def test_hub_non_friend_pairs_are_spread_across_partitions(graph, friends):
    non_friend_pairs = two_hop._hub_non_friend_pairs(graph).selectExpr(
        "spark_partition_id()", "*"
    )
    rows = collect_sorted_rows(non_friend_pairs)
    two_hop_neighbors = (
        set().union(*map(friends.get, friends[HUB])) - friends[HUB] - {HUB}
    )
    mutual_counts = {
        user: len(friends[user] & friends[HUB]) for user in two_hop_neighbors
    }
    assert sorted(row[1:] for row in rows) == sorted(
        row
        for user, n in mutual_counts.items()
        for row in ((HUB, user, n), (user, HUB, n))
    )
    assert np.bincount([row[0] for row in rows]).max() < len(rows) / 4


def test_three_hop_reach_shuffles_fewer_rows_than_edges(graph):
    _, cost = measure_cost_per_edge(
        measure_shuffle_rows, graph, estimates.reach_estimates
    )
    assert cost < 0.5


def test_sketches_too_large_to_merge_in_one_pass_are_nearly_exact(graph, friends):
    rows = collect_sorted_rows(estimates.reach_estimates(graph, hops=2, sketch_bits=17))
    assert {user: n for user, _, n in rows} == pytest.approx(
        count_reachable_users(friends, 2), rel=0.02, abs=2
    )


def test_bitmap_pruning_keeps_all_matches_with_few_false_positives(skewed):
    df = skewed.range(50_000).selectExpr("xxhash64(id) AS user_id", "id % 10 AS part")
    table = materialize(df, "table")
    lookup_keys = table.filter("part = 0").union(skewed.sql("VALUES (NULL, 0)"))
    retained_counts = dict(
        collect_sorted_rows(
            prune_by_keys_or_bitmap(table, lookup_keys, ["user_id"])
            .groupBy("part")
            .count()
        )
    )
    assert retained_counts.pop(0) == 5000 and sum(retained_counts.values()) < 4500


def test_pruning_keeps_rare_key_following_many_duplicates(skewed):
    table = materialize(
        skewed.range(50_000).selectExpr("id", "xxhash64(id) AS filler"), "table"
    )
    lookup_keys = skewed.range(0, 1000, 1, 1).selectExpr("id div 999 AS id")
    assert collect_sorted_rows(
        prune_by_keys_or_bitmap(table, lookup_keys, ["id"]).select("id")
    ) == [(0,), (1,)]


def test_community_summary_shuffles_under_two_rows_per_edge(graph, friends):
    def summarize_communities(graph):
        return communities.community_summary(
            graph, communities.friend_communities(graph)
        )

    rows, cost = measure_cost_per_edge(
        measure_shuffle_rows, graph, summarize_communities
    )
    assert sum(2 * row[2] + row[3] for row in rows) == sum(map(len, friends.values()))
    assert cost < 2
