"""Tests that work on hubs scales linearly, is balanced across tasks and uses scalable plans."""

import re
from itertools import combinations, pairwise, product
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kithnet.errors import MissingSharedDirectoryError
from kithnet.operators import hub_bitmaps, hub_sets, similarity, triangles, two_hop
from kithnet.operators.graph import FriendGraph, both_directions, edges
from kithnet.plans import staging
from kithnet.plans.relay import relay
from kithnet.plans.sizes import fits_broadcast, would_auto_broadcast
from kithnet.plans.skew import HUB_SIZE_SETTING, Hubs, skew_join
from kithnet.queries.catalog import QUERIES
from tests import brute_force
from tests.helpers import make_graph, collect_sorted_rows, new_session

NUM_FANS = 100_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """A session with auto-broadcast and AQE disabled, so only the library handles skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    return new_session(spark, settings)


@pytest.fixture(scope="module")
def two_stars(shuffling):
    """A graph with hubs -1 and -2 connected to each other and all fans (five billion fan pairs)."""
    friendships = shuffling.range(NUM_FANS).selectExpr(
        "stack(2, -1L, -2L) AS user_a", "id AS user_b"
    )
    links = both_directions(friendships.union(shuffling.sql("VALUES (-2L, -1L)")))
    return FriendGraph.from_links(links).saved()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def count_by_columns(df, *columns):
    return collect_sorted_rows(df.groupBy(*columns).count())


def test_forward_list_size_is_independent_of_hub_degree(two_stars):
    assert (
        triangles.forward_lists(two_stars).selectExpr("max(size(ids))").first()[0] == 2
    )


def test_friends_of_friends_with_hubs(two_stars):
    counts = two_hop.friends_of_friends_count(two_stars)
    assert count_by_columns(counts, "second_degree_count") == [
        (0, 2),
        (NUM_FANS - 1, NUM_FANS),
    ]


def test_suggestions_with_hubs(two_stars):
    suggestions = two_hop.friend_suggestions(two_stars, k=2)
    assert count_by_columns(suggestions, "candidate_id") == [
        (0, NUM_FANS - 1),
        (1, NUM_FANS - 1),
        (2, 2),
    ]


def test_finds_similar_hubs_without_enumerating_fan_pairs(two_stars):
    assert collect_sorted_rows(similarity.similar_friend_sets(two_stars)) == [
        (-2, -1, NUM_FANS, NUM_FANS / (NUM_FANS + 2))
    ]


def test_same_name_users_sharing_one_hub_are_not_duplicates(shuffling, two_stars):
    one_star = two_stars.with_friendships(two_stars.friendships.filter("user_a = -1"))
    profiles = shuffling.range(NUM_FANS).selectExpr(
        "id AS user_id", "'x' AS name", "'?' AS birth_date"
    )
    assert similarity.duplicate_accounts(one_star, profiles).isEmpty()


def test_skew_join_balances_hot_key_across_partitions(shuffling):
    df = shuffling.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    joined = skew_join(
        df, df.select("key").distinct().selectExpr("key", "1 AS found"), "key"
    )
    sizes = [
        size
        for _, size in count_by_columns(
            joined.filter("found = 1"), F.spark_partition_id()
        )
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 1.5 * 90_000 / 8


@pytest.mark.parametrize(("seed", "k", "min_mutual"), [(1, 1, 2), (2, 3, 1), (3, 2, 3)])
def test_suggestions_with_many_overlapping_hubs(spark, seed, k, min_mutual):
    rng = Random(seed)
    users = rng.sample(range(1000), 160)
    friendships = [
        (hub, fan) for hub in users[:5] for fan in users[5:] if rng.random() < 0.6
    ]
    friendships += [pair for pair in combinations(users, 2) if rng.random() < 0.012]
    graph = make_graph(new_session(spark, {HUB_SIZE_SETTING: "7"}), friendships)
    expected = brute_force.suggestions(
        brute_force.build_adjacency(friendships), k, min_mutual
    )
    assert (
        collect_sorted_rows(two_hop.friend_suggestions(graph, k, min_mutual))
        == expected
    )


def multi_hub_edges(num_fans, hubs_per_fan=6, num_hubs=40):
    rng = Random(0)
    return [
        (-hub, fan)
        for fan in range(num_fans)
        for hub in rng.sample(range(1, num_hubs + 1), hubs_per_fan)
    ]


@pytest.mark.parametrize(
    ("fans", "each", "hubs", "settings"),
    [
        (900, 6, 40, {"_COMPARISONS_PER_ROW": 1, "_JOINED_COHORTS": 8}),
        (600, 3, 12, {"_COMPARISONS_PER_ROW": 20, "_HUB_ENTRIES_PER_RANGE": 40}),
        (400, 20, 100, {}),
    ],
    ids=["split keys", "many ranges", "many hubs each"],
)
def test_two_hop_results_with_varied_hub_sets_match_brute_force(
    spark, monkeypatch, fans, each, hubs, settings
):
    for name, value in settings.items():
        monkeypatch.setattr(hub_sets, name, value)
    friendships = multi_hub_edges(fans, each, hubs)
    friendships += [(fan, fan + 7) for fan in range(0, fans - 100, 3)]
    friends = brute_force.build_adjacency(friendships)
    graph = make_graph(
        new_session(spark, {HUB_SIZE_SETTING: "30"}), friendships
    ).saved()
    assert collect_sorted_rows(
        two_hop.friend_suggestions(graph)
    ) == brute_force.suggestions(friends, 10, 2)
    assert collect_sorted_rows(two_hop.friends_of_friends_count(graph)) == [
        (
            user,
            len(neighbors),
            len(set().union(*map(friends.get, neighbors)) - neighbors - {user}),
        )
        for user, neighbors in sorted(friends.items())
    ]


@pytest.mark.parametrize(("each", "hubs"), [(6, 40), (20, 100)])
def test_work_scales_linearly_with_varied_hub_sets(spark, each, hubs):
    def count_join_rows(num_fans):
        shuffled_hubs = f"sort_array(transform(sequence(1L, {hubs}), h -> (xxhash64(id, h), h AS h)))"
        hubs_expr = f"sort_array(slice({shuffled_hubs}.h, 1, {each})) AS hubs"
        users = spark.range(num_fans).selectExpr("id AS user_id", hubs_expr)
        index = hub_sets._index_cohorts(hub_sets._build_cohorts(users, "count(*)"))
        return (
            index.split.count()
            + index.joined.count()
            + hub_bitmaps.build_tiles(index.ranged).count()
        )

    counts = [count_join_rows(num_fans) for num_fans in (4_000, 8_000, 16_000)]
    assert all(current <= 2.5 * previous for previous, current in pairwise(counts))
    assert counts[-1] < 200 * 16_000


def test_hubs_not_listed_explicitly_are_also_salted(spark):
    df = spark.range(501 * 2000).selectExpr("id % 501 AS user_id", "id AS friend_id")
    hubs = Hubs(df, "user_id")
    salted = (
        hubs.deal(df, ["user_id"], "friend_id").select("user_id", "salt").distinct()
    )
    replicated = hubs.copy(spark.range(501).toDF("user_id"), ["user_id"])
    assert (
        collect_sorted_rows(salted)
        == collect_sorted_rows(replicated)
        == list(product(range(501), range(4)))
    )


def test_rows_exploded_from_a_small_file_are_not_broadcast(spark, capsys):
    adjacency = spark.range(1).selectExpr(
        "id AS user_id", "array_repeat(1L, 3000000) AS friends"
    )
    entries = edges(staging.materialize(adjacency, "lists"))
    candidates = spark.range(10**9).selectExpr("id AS user_id", "id AS friend_id")
    assert would_auto_broadcast(entries) and not fits_broadcast(entries)
    joined = Hubs(entries, "user_id").join(
        candidates, entries, entries.columns, "left_semi"
    )
    assert "Broadcast" not in get_query_plan(joined, capsys)


@pytest.mark.parametrize(
    "name",
    ["mutual_friends", "mutual_friend_counts", "youngest_friends", "closest_friends"],
)
def test_plans_stay_in_the_jvm_and_use_equi_joins(name, shuffling, medium_dir, capsys):
    plan = get_query_plan(QUERIES[name](shuffling, medium_dir), capsys)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert "salt" in plan


def test_triangles_scan_two_columns_and_build_lists_once(shuffling, medium_dir, capsys):
    plan = get_query_plan(
        QUERIES["mutual_friend_counts"](shuffling, medium_dir), capsys
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<user_id:bigint,friend_id:bigint>"
    ]


def test_top_k_limits_are_applied_before_shuffle(spark, small_dir, capsys):
    global_plan = get_query_plan(
        QUERIES["top_mutual_friend_pairs"](spark, small_dir), capsys
    )
    assert "TakeOrderedAndProject" in global_plan
    per_user_plan = get_query_plan(QUERIES["closest_friends"](spark, small_dir), capsys)
    assert re.search(r"WindowGroupLimit .*Partial", per_user_plan)


def test_relay_shuffles_only_values_and_survives_cache_eviction(shuffling, capsys):
    edges = staging.materialize(make_graph(shuffling, [(1, 2), (2, 3)]).edges, "edges")
    values = shuffling.range(1, 3).selectExpr("id AS user_id", "10 * id AS value")
    with relay(edges, Hubs(edges, "user_id")) as send:
        assert (
            "Exchange"
            not in get_query_plan(send(values), capsys).split("InMemoryTableScan")[0]
        )
        before = collect_sorted_rows(send(values).select("user_id", "value"))
        shuffling.catalog.clearCache()
        assert collect_sorted_rows(send(values).select("user_id", "value")) == before
    assert before == [(1, 20), (2, 10), (3, 20)]


def test_checkpoints_remain_in_shared_directory_until_superseded(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    checkpointer = staging.IterationCheckpointer("steps")
    with staging.scratch_scope(spark):
        first_dir = get_storage_dir(checkpointer.advance(spark.range(3))[0])
        second_dir = get_storage_dir(checkpointer.advance(spark.range(4))[0])
        assert second_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert second_dir.exists() and not first_dir.exists()
    assert not second_dir.exists()


def test_cluster_requires_shared_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedDirectoryError):
        staging.scratch_path(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "table"
        )
