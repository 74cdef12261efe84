"""Tests for release pseudonymisation, small-group suppression, and shard balance and locality."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from kithnet import cli
from kithnet.errors import IncompleteOutputError
from kithnet.jobs import publications
from kithnet.operators import releases
from kithnet.plans.ranking import with_exclusive_prefix_sum
from tests.helpers import (
    read_output_lines,
    collect_sorted_rows,
    new_session,
    to_bidirectional_edges,
    write_tables,
)
from tests.query_runs import NetworkFixture, submit_queries

QUERY_NAMES = ["pseudonymised_release", "network_sharding", "user_ages"]


@pytest.fixture(
    scope="module", params=[("spark", "medium_dir"), ("skewed", "odd_dir")], ids=str
)
def network(request):
    session, data_dir = map(request.getfixturevalue, request.param)
    with submit_queries(session, data_dir, QUERY_NAMES) as futures:
        yield NetworkFixture(data_dir, futures)


@pytest.fixture
def tables(tmp_path):
    """Write tables for ten users of the same state and age, ten of mixed ages, and two outliers."""
    profiles = [(n, "name", "street", "OH", "1/1/1990") for n in range(10)]
    profiles += [
        (n, "name", "street", "TX", f"1/1/{1800 + 10 * n}") for n in range(10, 20)
    ]
    profiles += [(20, "name", "street", "OH", "1/1/1950")]
    links = to_bidirectional_edges([(0, 1), (0, 20), (0, 99)]) + [(2, 3)]
    write_tables(tmp_path, {"friend_links": links, "user_profiles": profiles})
    return [f"{tmp_path}/{name}.parquet" for name in ("friend_links", "user_profiles")]


def test_release_matches_reference_implementation(network):
    rows = network.result("pseudonymised_release")
    aliases = {user: alias for user, alias, *_ in rows}
    assert sorted(aliases.values()) == list(range(1, len(rows) + 1))
    assert (
        len(rows) < 1000
        or abs(np.corrcoef(range(len(rows)), [*aliases.values()])[0, 1]) < 0.1
    )

    states = dict(network.select("user_id, state FROM user_profiles"))
    ages = network.table("user_ages").select(["user_id", "age"]).drop_null()
    age_bands = {user: age // 10 * 10 for user, age in collect_sorted_rows(ages)}
    quasi_ids = {
        user: (states.get(user), age_bands.get(user))
        for user in {*states, *network.friends}
    }
    for prefix_len in (1, 0):
        group_sizes = Counter(quasi_ids.values())
        quasi_ids |= {
            u: (*key[:prefix_len], None, None)[:2]
            for u, key in quasi_ids.items()
            if group_sizes[key] < 10
        }
    adjacency = {
        user: sorted(map(aliases.get, network.friends.get(user, ())))
        for user in quasi_ids
    }
    assert rows == [
        (u, aliases[u], *quasi_ids[u], len(adjacency[u]), str(adjacency[u]))
        for u in sorted(quasi_ids)
    ]


def test_shards_are_balanced_and_colocate_most_friends(network):
    rows = network.result("network_sharding")
    shard_by_user = {user: shard for user, shard, *_ in rows}
    assert rows == [
        (
            user,
            shard_by_user[user],
            len(friends),
            sum(shard_by_user[friend] == shard_by_user[user] for friend in friends),
        )
        for user, friends in sorted(network.friends.items())
    ]
    _, shard_ids, degrees, local_degrees = np.array(rows, object).T
    assert set(shard_ids) <= set(range(16))
    for shard_degrees in (
        degrees[shard_ids == shard_id] for shard_id in set(shard_ids)
    ):
        assert sum(shard_degrees) < sum(degrees) / 16 + max(shard_degrees)
    assert len(rows) < 1000 or sum(local_degrees) >= 0.6 * sum(degrees)


def test_secret_determines_aliases_and_release_omits_user_ids(spark, tables, tmp_path):
    def run_release(name, secret):
        paths = [f"{tmp_path}/{name}", f"{tmp_path}/{name}-aliases"]
        assert (
            cli.main(["release", *tables, *paths, secret, "--as-of-year", "2020"]) == 0
        )
        return dict(collect_sorted_rows(pq.read_table(paths[1])))

    # These secrets are dummy test values.
    (tmp_path / "secret").write_text("one\n")
    aliases = run_release("out", "one")
    assert (
        run_release("same", f"@{tmp_path}/secret")
        == aliases
        != run_release("other", "two")
    )
    users = pq.read_table(tmp_path / "out/users")
    assert users.column_names == ["alias", "state", "age_band"]
    group_sizes = Counter(row[1:] for row in collect_sorted_rows(users))
    assert group_sizes == {("OH", 30): 10, ("TX", None): 10, (None, None): 2}
    friends = ",".join(map(str, sorted(aliases[user] for user in (1, 20, 99))))
    assert {f"{aliases[0]}\t{friends}", f"{aliases[2]}\t"} < set(
        read_output_lines(tmp_path / "out/lists")
    )
    assert (
        cli.main(["release", *tables, f"{tmp_path}/out", f"{tmp_path}/again", "one"])
        == 1
    )


@pytest.mark.parametrize("aliases", ["aliases", "out/aliases"])
def test_unsafe_release_is_not_published(spark, tables, tmp_path, monkeypatch, aliases):
    monkeypatch.setattr(
        releases, "without_small_groups", lambda users, min_group: users
    )
    assert (
        cli.main(
            ["release", *tables, f"{tmp_path}/out", f"{tmp_path}/{aliases}", "one"]
        )
        == 1
    )
    assert not (tmp_path / "out").exists() and not (tmp_path / aliases).exists()


def test_single_shard_is_readable_and_incomplete_output_is_rejected(spark, tmp_path):
    triangles = [
        (a + offset, b + offset)
        for offset in (0, 10)
        for a, b in ((1, 2), (2, 3), (1, 3))
    ]
    links_path = (
        write_tables(tmp_path, {"friend_links": to_bidirectional_edges(triangles)})
        + "/friend_links.parquet"
    )
    assert cli.main(["shard", links_path, f"{tmp_path}/out", "--shards", "2"]) == 0
    shard_id = dict(collect_sorted_rows(pq.read_table(tmp_path / "out/directory")))[1]
    shard_table = pq.read_table(tmp_path / f"out/lists/shard={shard_id}")
    assert collect_sorted_rows(shard_table) == sorted(
        (*edge, shard_id) for edge in to_bidirectional_edges(triangles[:3])
    )
    with pytest.raises(IncompleteOutputError):
        publications.read_shards(spark, f"{tmp_path}/stopped")


def test_prefix_sum_accumulates_across_partitions(spark):
    session = new_session(spark, {"spark.sql.adaptive.enabled": "false"})
    prefix_sums_df = with_exclusive_prefix_sum(
        session.range(500).repartition(3), ["id"], "id"
    )
    assert collect_sorted_rows(prefix_sums_df) == [
        (n, n * (n - 1) // 2) for n in range(500)
    ]
