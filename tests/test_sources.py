"""Tests for reading text across input splits, text round trips and the merged table."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithnet.errors import RejectedLinesError
from kithnet.jobs.loads import load_profiles
from kithnet.sources import reports
from kithnet.sources.exports import read_adjacency, read_profiles, read_rejected
from kithnet.sources.lines import read_lines, read_numbered_lines, restore_in_order
from tests.helpers import make_df, collect_sorted_rows, new_session, write_lines

IDS = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture(scope="module")
def tiny_splits(spark):
    return new_session(spark, {"spark.sql.files.maxPartitionBytes": "200"})


def test_lines_are_numbered_across_splits(tiny_splits, tmp_path):
    lines = [f"line {number}" * (number % 4) for number in range(1, 151)]
    path = write_lines(tmp_path / "a+b c.txt", lines)
    assert read_lines(tiny_splits, path).rdd.getNumPartitions() > 5
    expected = [
        (f"file:{path}", number, line) for number, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(read_numbered_lines(tiny_splits, path)) == expected


def test_keeps_last_profile_line_across_splits_and_files(tiny_splits, tmp_path):
    write_lines(tmp_path / "a b.txt", [f"{n % 3},name {n}" for n in range(200)])
    write_lines(tmp_path / "a!.txt", ["0,later,x,somewhere", '0,"last'])
    assert collect_sorted_rows(read_profiles(tiny_splits, str(tmp_path))) == [
        (0, '"last', None, None, None),
        (1, "name 199", None, None, None),
        (2, "name 197", None, None, None),
    ]


def test_restored_files_preserve_full_names_and_order(spark, tmp_path):
    names = sorted(
        ["", "_é/=%.txt", "a", "a b", "a.txt", "n" * 254 + "1", "n" * 254 + "2"]
    )
    lines = [
        (name, n, line) for name in names for n, line in ((1, f"7,{name}"), (2, "bad"))
    ]
    restore_in_order(make_df(spark, "profile_lines", lines), f"{tmp_path}/users")
    profiles = load_profiles(spark, f"{tmp_path}/users", f"{tmp_path}/out")
    assert collect_sorted_rows(profiles.select("name", "line_count")) == [
        (names[-1], len(names))
    ]
    assert [
        row[0]
        for row in collect_sorted_rows(
            read_rejected(spark, f"{tmp_path}/out", "profile")
        )
    ] == names


def test_text_job_cleans_up_scratch_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/*"))
    load_profiles(
        spark, write_lines(tmp_path / "users.txt", ["1,Ann"]), f"{tmp_path}/out"
    )
    assert set(checkpoint_dir.glob("*/*")) == before


def test_long_adjacency_list_is_not_truncated(spark, tmp_path):
    friends = list(range(300_000))
    path = write_lines(tmp_path / "hub.txt", [f"7\t{','.join(map(str, friends))}"])
    assert collect_sorted_rows(read_adjacency(spark, path)) == [(7, friends)]


def test_read_adjacency_raises_on_malformed_lines(spark, tmp_path):
    with pytest.raises(RejectedLinesError, match="1 adjacency"):
        read_adjacency(spark, write_lines(tmp_path / "lists.txt", ["4\t5", "5\t4,abc"]))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.tuples(IDS, IDS), st.lists(IDS, max_size=4), max_size=20))
def test_mutual_friend_lists_and_counts_round_trip(
    spark, tmp_path_factory, friends_by_pair
):
    rows = [(*pair, ids, len(ids)) for pair, ids in sorted(friends_by_pair.items())]
    schema = "user_a bigint, user_b bigint, mutual_friends array<bigint>, mutual_count bigint"
    df = spark.createDataFrame(rows, schema)
    output_dir = tmp_path_factory.mktemp("stored")
    reports.write_text(df, f"{output_dir}/lists", reports.MUTUAL_FRIENDS)
    reports.write_text(df, f"{output_dir}/counts", reports.PAIR_COUNTS)
    assert collect_sorted_rows(
        reports.read_mutual_friends(spark, f"{output_dir}/lists")
    ) == [r[:3] for r in rows]
    counts = [(a, b, count) for a, b, _, count in rows]
    assert (
        collect_sorted_rows(reports.read_pair_counts(spark, f"{output_dir}/counts"))
        == counts
    )
