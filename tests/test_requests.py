"""Test that large batches of pair requests use adjacency lists and match the row-based results."""

from itertools import combinations

import pytest

from kithnet.operators.graph import FriendGraph
from kithnet.operators.requests import connection_degrees
from tests import brute_force
from tests.helpers import (
    make_df,
    make_graph,
    collect_sorted_rows,
    measure_shuffle_rows,
    new_session,
    to_bidirectional_edges,
)


def expected_separation(friendships, pairs):
    friends = brute_force.build_adjacency(friendships)

    def get_distance_and_path_count(source, target):
        frontier = [source]
        for hops in (1, 2, 3):
            frontier = [friend for user in frontier for friend in friends.get(user, ())]
            if target in frontier:
                return hops, frontier.count(target)
        return None, 0

    return [(*pair, *get_distance_and_path_count(*pair)) for pair in sorted(pairs)]


def make_requests_df(spark, pairs):
    return make_df(
        spark,
        "pair_requests",
        [(request_id, *pair) for request_id, pair in enumerate(pairs)],
    )


def test_large_request_batch_avoids_shuffling_one_row_per_friend(spark):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    friendships = [
        (user, user + offset) for user in range(200) for offset in range(1, 11)
    ]
    requested_pairs = [
        (user, user + offset) for user in range(200) for offset in (5, 15, 25, 35)
    ]
    graph = make_graph(session, friendships)
    requests_df = make_requests_df(session, requested_pairs)
    rows = []
    shuffle_row_count = measure_shuffle_rows(
        session,
        lambda: rows.extend(
            collect_sorted_rows(connection_degrees(graph, requests_df))
        ),
    )
    assert rows == expected_separation(friendships, requested_pairs)
    assert shuffle_row_count < 80 * len(requested_pairs)


@pytest.mark.parametrize("session", ["skewed", "crowded"])
def test_connection_degrees_with_hubs_nulls_duplicates_and_unknown_users(
    session, request
):
    session = request.getfixturevalue(session)
    friendships = [(0, friend) for friend in range(1, 40)] + [
        (1, friend) for friend in range(30, 60)
    ]
    friendships += [(59, 60), (60, 61), (61, 62), (-5, 62)]
    # User 60 is a hub only through unreciprocated edges, so most of its edges have no friendship row.
    invalid_edges = [(60, other) for other in range(100, 200)] + [
        (3, 3),
        (3, None),
        (None, 3),
    ]
    links_df = make_df(
        session, "friend_links", to_bidirectional_edges(friendships) * 2 + invalid_edges
    )
    requested_pairs = list(combinations([-5, *range(63), 100, 999], 2))
    requests_df = make_requests_df(
        session,
        [*to_bidirectional_edges(requested_pairs), (3, 3), (3, None), (None, None)],
    )
    result_df = connection_degrees(FriendGraph.from_links(links_df), requests_df)
    assert collect_sorted_rows(result_df) == expected_separation(
        friendships, requested_pairs
    )


@pytest.mark.parametrize(("friendships", "asked"), [([], [(1, 2)]), ([(1, 2)], [])])
def test_connection_degrees_without_friendships_or_requests(skewed, friendships, asked):
    result_df = connection_degrees(
        make_graph(skewed, friendships), make_requests_df(skewed, asked)
    )
    assert collect_sorted_rows(result_df) == expected_separation(friendships, asked)
