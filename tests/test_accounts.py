"""End-to-end tests for the account erasure and consolidation jobs. All users are synthetic."""

from datetime import datetime

import pytest

from kithnet import cli
from kithnet.operators import accounts
from kithnet.sources.exports import read_rejected
from tests.helpers import (
    read_output_lines,
    collect_sorted_rows,
    to_bidirectional_edges,
    write_lines,
    write_tables,
)


@pytest.fixture
def erase(spark, tmp_path):
    deletions = [
        (n, n, "delete", None, None, None, None, datetime(2020, 1, 1)) for n in (2, 8)
    ]
    write_tables(tmp_path, {"profile_changes": deletions})
    adjacency_path = write_lines(
        tmp_path / "lists.txt", ["1\t3,02,2", "2\t1,3", "3\t2", "4\t2,oops"]
    )
    write_lines(tmp_path / "users" / "b.txt", ["1,last", "+2,Bo"])
    write_lines(tmp_path / "users" / "a.txt", ["1,first", "2,Bo", "1,second"])
    paths = (
        tmp_path / name for name in ("users", "profile_changes.parquet", "out", "audit")
    )
    args = ["erase", adjacency_path, *map(str, paths)]
    return lambda: cli.main(args)


def test_erasure_rewrites_both_files_and_audits_removed_records(spark, erase, tmp_path):
    assert erase() == 0
    assert sorted(read_output_lines(tmp_path / "out" / "adjacency")) == ["1\t3", "3\t"]
    assert read_output_lines(tmp_path / "out" / "profile") == [
        "1,first",
        "1,second",
        "1,last",
    ]
    removed_df = spark.read.parquet(f"{tmp_path}/audit/removed")
    assert collect_sorted_rows(removed_df) == [(2, 1, 2, 2, 3), (8, 0, 0, 0, 0)]
    assert (
        collect_sorted_rows(read_rejected(spark, f"{tmp_path}/audit", "adjacency"))[0][
            2
        ]
        == "4\t2,oops"
    )
    assert erase() == 1


def test_output_referencing_erased_account_is_not_published(
    erase, tmp_path, monkeypatch
):
    monkeypatch.setattr(accounts, "lists_without", lambda adjacency, erased: adjacency)
    assert erase() == 1
    assert not (tmp_path / "out").exists()


def test_transitive_duplicates_are_merged_into_smallest_id(spark, tmp_path):
    # Accounts 1 and 3 have no mutual friends, but each shares two with account 2.
    friendships = [
        (1, 10),
        (1, 11),
        (2, 10),
        (2, 11),
        (2, 12),
        (2, 13),
        (3, 12),
        (3, 13),
    ]
    profiles = [
        (user, "Ann", f"{user} Elm St", "OH", "1/1/1990") for user in (1, 2, 3, 4)
    ]
    write_tables(
        tmp_path,
        {
            "friend_links": to_bidirectional_edges(friendships),
            "user_profiles": profiles,
        },
    )
    paths = [
        f"{tmp_path}/{name}"
        for name in ("friend_links.parquet", "user_profiles.parquet")
    ]
    for _ in range(2):
        assert cli.main(["consolidate", *paths, f"{tmp_path}/out"]) == 0
    survivors, deduplicated_profiles, links = (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/{name}"))
        for name in ("survivors", "profiles", "links")
    )
    assert survivors == [(2, 1), (3, 1)]
    assert deduplicated_profiles == [profiles[0], profiles[3]]
    merged_edges = to_bidirectional_edges((1, friend) for friend in (10, 11, 12, 13))
    assert links == [(*edge, None, 2) for edge in sorted(merged_edges)]
