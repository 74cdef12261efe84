"""Compute results for lookup requests on pairs of users.

``requests`` has the schema ``(request_id, user_id, other_id, requested_at)``; rows that share a
request id are duplicates. Each unordered pair is computed once, however often it is requested.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.dates import to_micros, period_number
from kithnet.functions.ids import ordered_pair
from kithnet.operators.changes import USABLE_FRIEND_CHANGE
from kithnet.operators.graph import PAIR_KEY, FriendGraph
from kithnet.operators.pairs import (
    connected_pairs,
    describe_pairs,
    shared_friends,
    smaller_first,
    steps_from,
)
from kithnet.plans.sizes import fits_broadcast
from kithnet.plans.skew import skew_join, skew_join_distinct
from kithnet.plans.staging import materialize

VALID_REQUEST_SQL = "ifnull(user_id <> other_id, false)"


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct ``(user_a, user_b)`` pairs from requests for two different users."""
    return _with_pair_key(requests).select(*PAIR_KEY).distinct()


def requested_mutual_friends(graph: FriendGraph, requests: DataFrame) -> DataFrame:
    """Return each request with ``are_friends``, ``mutual_count`` and sorted ``mutual_friends``.

    All three are null unless the request references two different users.
    """
    requests = requests.select("request_id", "user_id", "other_id")
    requests = materialize(requests.distinct(), "requests")
    pair_results = connected_pairs(graph.saved(), requested_pairs(requests))
    valid_results = skew_join(
        _with_pair_key(requests), pair_results, PAIR_KEY
    ).selectExpr(
        *requests.columns,
        "ifnull(are_friends, false) AS are_friends",
        "ifnull(mutual_count, 0) AS mutual_count",
        "ifnull(mutual_friends, array()) AS mutual_friends",
    )
    invalid_requests = requests.filter(f"NOT {VALID_REQUEST_SQL}")
    return valid_results.unionByName(invalid_requests, allowMissingColumns=True)


def requested_mutual_profiles(
    graph: FriendGraph, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, mutual_id, name, state)`` for each mutual friend with a profile."""
    mutual_profiles = _join_mutual_profiles(
        graph.saved(), profiles, requested_pairs(requests), "inner"
    )
    # Both sides can be skewed: two hubs have many mutual friends, and a pair may be requested often.
    mutual_profiles = graph.hubs.deal(mutual_profiles, PAIR_KEY, "mutual_id", "share")
    keyed_requests = graph.hubs.copy(
        _with_pair_key(requests).select("request_id", *PAIR_KEY), PAIR_KEY, "share"
    )
    return skew_join_distinct(
        keyed_requests, mutual_profiles, [*PAIR_KEY, "share"], "inner"
    ).select("request_id", "mutual_id", "person.name", "person.state")


def request_answers(
    graph: FriendGraph, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, mutual_count, mutual_profiles)`` for requests for two different users.

    The count includes all mutual friends; the array contains those with a profile, sorted by id.
    """
    pair_results = (
        _join_mutual_profiles(
            graph.saved(), profiles, requested_pairs(requests), "left"
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("count(*) AS mutual_count"), F.expr("collect_list(person) AS people")
        )
    )
    keyed_requests = _with_pair_key(requests).select("request_id", *PAIR_KEY)
    return skew_join_distinct(keyed_requests, pair_results, PAIR_KEY).selectExpr(
        "request_id",
        "ifnull(mutual_count, 0) AS mutual_count",
        "ifnull(sort_array(people), array()) AS mutual_profiles",
    )


def connection_degrees(graph: FriendGraph, requests: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, degree, route_count)`` for each distinct requested pair.

    ``degree`` is the shortest path length, or null if there is no path within three hops.
    ``route_count`` is the number of such shortest paths.
    """
    graph = graph.saved()
    pairs = requested_pairs(requests)
    if not fits_broadcast(graph.friendships) and not fits_broadcast(pairs):
        graph = graph.with_lists()
    pair_stats = materialize(describe_pairs(graph, pairs), "pairs")
    distant_pairs = pair_stats.filter("NOT are_friends AND mutual_count = 0")
    return pair_stats.join(
        _count_three_hop_paths(graph, distant_pairs), PAIR_KEY, "left"
    ).selectExpr(
        *PAIR_KEY,
        "CASE WHEN are_friends THEN 1 WHEN mutual_count > 0 THEN 2 WHEN routes > 0 THEN 3 END"
        " AS degree",
        "if(are_friends, 1, mutual_count + ifnull(routes, 0)) AS route_count",
    )


def request_conversion(
    graph: FriendGraph,
    requests: DataFrame,
    changes: DataFrame,
    window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the conversion rate of requests about non-friends, by mutual friend count.

    A request converts if the requester adds the other user within ``window``.
    """
    return (
        _with_conversion(requests, changes, window)
        .groupBy(*PAIR_KEY)
        .agg(F.expr("count(*) AS asked"), F.expr("count_if(converted) AS added"))
        .join(
            connected_pairs(graph.saved(), requested_pairs(requests)), PAIR_KEY, "left"
        )
        .filter("are_friends IS NOT TRUE")
        .groupBy(F.expr("ifnull(mutual_count, 0) AS mutual_count"))
        .agg(
            F.expr("sum(asked) AS request_count"),
            F.expr("sum(added) AS converted_count"),
            F.expr("sum(added) / sum(asked) AS conversion_rate"),
        )
    )


def _with_pair_key(requests: DataFrame) -> DataFrame:
    return requests.filter(VALID_REQUEST_SQL).select(
        "*", *ordered_pair("user_id", "other_id")
    )


def _join_mutual_profiles(
    graph: FriendGraph, profiles: DataFrame, pairs: DataFrame, how: str
) -> DataFrame:
    profile_lookup = profiles.selectExpr(
        "user_id AS mutual_id", "struct(user_id, name, state) AS person"
    )
    return graph.hubs.join(
        shared_friends(graph, pairs), profile_lookup, "mutual_id", how
    )


def _count_three_hop_paths(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, routes)`` for pairs connected by a three-hop path.

    Expands one hop from the endpoint chosen by ``smaller_first``, then sums the mutual friend
    counts between each neighbour reached and the other endpoint.
    """
    first_hops = steps_from(graph, smaller_first(pairs, graph.hubs)).select(
        "user_id", "other_id", *ordered_pair("friend_id", "other_id")
    )
    first_hops = materialize(first_hops, "first-steps")
    remaining_paths = connected_pairs(graph, first_hops.select(*PAIR_KEY).distinct())
    return (
        skew_join(
            first_hops,
            remaining_paths.select(*PAIR_KEY, "mutual_count"),
            PAIR_KEY,
            "inner",
        )
        .groupBy(*ordered_pair("user_id", "other_id"))
        .agg(F.expr("sum(mutual_count) AS routes"))
    )


def _with_conversion(
    requests: DataFrame, changes: DataFrame, window: timedelta
) -> DataFrame:
    """Add ``converted``: whether the requester adds the other user within the next ``window``.

    Events are bucketed into periods of that length. Only the last add in the request's period and
    the first in the next affect the result, which avoids joining each request to all of its adds.
    """
    adds_by_period = (
        changes.filter(f"{USABLE_FRIEND_CHANGE} AND change_kind = 'add'")
        .withColumn("own", period_number("changed_at", window))
        .selectExpr("*", "friend_id AS other_id", "stack(2, own, own - 1) AS period")
        .groupBy("user_id", "other_id", "period")
        .agg(
            F.expr("max(if(own = period, changed_at, NULL)) AS last_add"),
            F.expr("min(if(own > period, changed_at, NULL)) AS next_add"),
        )
    )
    keyed_requests = _with_pair_key(requests).withColumn(
        "period", period_number("requested_at", window)
    )
    in_window_sql = (
        f"unix_micros(next_add) - unix_micros(requested_at) <= {to_micros(window)}"
    )
    return skew_join_distinct(
        keyed_requests, adds_by_period, ["user_id", "other_id", "period"]
    ).selectExpr(
        "*", f"ifnull(last_add >= requested_at OR {in_window_sql}, false) AS converted"
    )
