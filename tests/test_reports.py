"""End-to-end tests for the four text reports, on a network of 13 synthetic users."""

import pytest

from kithnet import cli
from kithnet.errors import IncompleteOutputError, OutputExistsError, RejectedLinesError
from kithnet.jobs import loads
from kithnet.jobs import reports as jobs
from kithnet.queries.ages import USER_AGES_SQL
from kithnet.sources import reports
from kithnet.sources.exports import InputStager, TextOptions, read_rejected
from tests.helpers import (
    read_part_files,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    new_session,
    write_lines,
)

ADJACENCY_LINES = [
    *(
        "0\t1,2,3,10",
        "1\t0,2,3",
        "2\t0,1,3,10",
        "3\t0,1,2,4",
        "4\t3,5,6",
        "5\t4,6",
        "6\t4,5,7",
    ),
    *("7\t6,8", "8\t7,9", "9\t8,10,11", "10\t0,2,9,11", "11\t9,10", "12\t"),
]
NAMES = "Ann Bo Cy Di Ed Flo Gus Hal Ivy Jo Kim Lu Max".split()
BIRTH_YEARS = [
    1990,
    1985,
    2000,
    1970,
    1960,
    1955,
    1950,
    1995,
    1940,
    1980,
    1975,
    1965,
    1930,
]
PROFILE_LINES = [
    f"{user},{name},x,{100 + user} Elm St,x,{('OH', 'TX', 'CA')[user % 3]},x,x,x,1/2/{year}"
    for user, (name, year) in enumerate(zip(NAMES, BIRTH_YEARS))
]

MUTUAL_FRIENDS = [
    *(
        "0 1\t[2, 3]",
        "0 10\t[2]",
        "0 2\t[1, 3, 10]",
        "0 3\t[1, 2]",
        "1 2\t[0, 3]",
        "1 3\t[0, 2]",
    ),
    *(
        "10 11\t[9]",
        "2 10\t[0]",
        "2 3\t[0, 1]",
        "3 4\t[]",
        "4 5\t[6]",
        "4 6\t[5]",
        "5 6\t[4]",
    ),
    *("6 7\t[]", "7 8\t[]", "8 9\t[]", "9 10\t[11]", "9 11\t[10]"),
]
TOP_PAIRS = [
    *("0 2\t3", "0 1\t2", "0 3\t2", "1 2\t2", "1 3\t2"),
    *("2 3\t2", "0 10\t1", "2 10\t1", "4 5\t1", "4 6\t1"),
]
MUTUAL_PROFILES = [
    *(
        "0 1\t[Cy:CA, Di:OH]",
        "0 10\t[Cy:CA]",
        "0 2\t[Bo:TX, Di:OH, Kim:TX]",
        "0 3\t[Bo:TX, Cy:CA]",
    ),
    *(
        "1 2\t[Ann:OH, Di:OH]",
        "1 3\t[Ann:OH, Cy:CA]",
        "10 11\t[Jo:OH]",
        "2 10\t[Ann:OH]",
    ),
    *("2 3\t[Ann:OH, Bo:TX]", "4 5\t[Gus:OH]", "4 6\t[Flo:CA]", "5 6\t[Ed:TX]"),
    *("9 10\t[Lu:CA]", "9 11\t[Kim:TX]"),
]
AGE_RANKING = [
    *("7\t107 Elm St,70", "5\t105 Elm St,60", "4\t104 Elm St,50", "9\t109 Elm St,45"),
    *("11\t111 Elm St,40", "2\t102 Elm St,30", "6\t106 Elm St,25", "8\t108 Elm St,25"),
    *("0\t100 Elm St,20", "1\t101 Elm St,20"),
]


@pytest.fixture
def lists(tmp_path):
    write_lines(tmp_path / "lists" / "a.txt", ADJACENCY_LINES[:6])
    write_lines(tmp_path / "lists" / "b.txt", [*ADJACENCY_LINES[6:], "5\t4,abc"])
    return str(tmp_path / "lists")


@pytest.fixture
def users(tmp_path):
    return write_lines(tmp_path / "users.txt", ["id,name", *PROFILE_LINES])


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def run(*args):
    return cli.main([str(arg) for arg in args])


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def assert_all_reports(output_dir):
    mutual_friends_dir, top_pairs_dir, profiles_dir, ages_dir = (
        output_dir / name for name in jobs.REPORT_NAMES
    )
    assert sorted(read_output_lines(mutual_friends_dir)) == MUTUAL_FRIENDS
    assert sorted(read_output_lines(profiles_dir)) == MUTUAL_PROFILES
    assert (read_part_files(top_pairs_dir), read_part_files(ages_dir)) == (
        [TOP_PAIRS],
        [AGE_RANKING],
    )


def test_mutual_friends(spark, lists, out):
    assert run("mutual-friends", lists, out) == 0
    assert sorted(read_output_lines(out)) == MUTUAL_FRIENDS
    assert all(part == sorted(part) for part in read_part_files(out))
    rejected = collect_sorted_rows(read_rejected(spark, str(out), "adjacency"))
    assert rejected == [(f"file:{lists}/b.txt", "bad_friend_id", "5\t4,abc")]


def test_ordered_report_is_sorted_across_files(spark, lists, out):
    session = new_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    jobs.write_mutual_friends_report(session, lists, str(out), ordered=True)
    assert len(read_part_files(out)) > 1 and read_output_lines(out) == MUTUAL_FRIENDS


def test_top_pairs_and_reranking_from_staged_counts(spark, lists, out, tmp_path):
    assert run("top-pairs", lists, out, tmp_path / "stage") == 0
    assert read_part_files(out) == [TOP_PAIRS]
    assert len(read_output_lines(tmp_path / "stage")) == len(MUTUAL_FRIENDS)
    assert run("rank-counts", tmp_path / "stage", tmp_path / "three", "-k", 3) == 0
    assert read_part_files(tmp_path / "three") == [TOP_PAIRS[:3]]


def test_mutual_profiles(spark, lists, users, out, tmp_path):
    assert run("mutual-profiles", lists, out, tmp_path / "stage", users) == 0
    assert sorted(read_output_lines(out)) == MUTUAL_PROFILES
    assert sorted(read_output_lines(tmp_path / "stage")) == MUTUAL_FRIENDS
    assert [
        row[2] for row in collect_sorted_rows(read_rejected(spark, str(out), "profile"))
    ] == ["id,name"]


def test_oldest_youngest_friend(spark, lists, users, out):
    assert run("oldest-youngest-friend", lists, users, out, "--as-of-year", 2020) == 0
    assert read_part_files(out) == [AGE_RANKING]


def test_unknown_ages_rank_first_unless_dropped(spark, users, tmp_path):
    adjacency_path = write_lines(tmp_path / "lists.txt", ["12\t99", "98\t8", "7\t6,7"])
    args = ("--as-of-year", 2021)
    known_age_lines = ["98\t,81", "7\t107 Elm St,26"]
    assert (
        run("oldest-youngest-friend", adjacency_path, users, tmp_path / "all", *args)
        == 0
    )
    assert read_output_lines(tmp_path / "all") == [
        "12\t112 Elm St,9223372036854775807",
        *known_age_lines,
    ]
    args += ("--drop-unknown",)
    assert (
        run("oldest-youngest-friend", adjacency_path, users, tmp_path / "known", *args)
        == 0
    )
    assert read_output_lines(tmp_path / "known") == known_age_lines


def test_reports_ignore_input_order_duplicates_and_padding(spark, users, out, tmp_path):
    split_lines = (
        line.split("\t") for line in reversed(ADJACENCY_LINES) if line[0] not in "57"
    )
    lines = [
        f"{user} {','.join(reversed(ids.split(',')))}" for user, ids in split_lines
    ]
    lines += ["  005\t4,,6,6, junk", "", "7\t6", "7\t8\r", ADJACENCY_LINES[0]]
    adjacency_path = write_lines(tmp_path / "untidy.txt", lines)
    assert run("all-reports", adjacency_path, users, out, "--as-of-year", 2020) == 0
    assert_all_reports(out)


def test_restart_reruns_only_incomplete_reports(spark, lists, users, out):
    def run_reports(**kwargs):
        return jobs.write_all_reports(
            spark, lists, users, str(out), as_of_year=2020, **kwargs
        )

    assert run_reports(stop_after=1) == ["mutual_friends_report"]
    first_run_mtimes = get_file_mtimes(out)
    write_lines(out / "top_mutual_pairs_report" / "part-00000", ["0 2\t"])
    assert run_reports() == list(jobs.REPORT_NAMES[1:])
    assert_all_reports(out)
    final_mtimes = get_file_mtimes(out)
    assert first_run_mtimes.items() <= final_mtimes.items()
    assert [
        read_output_lines(backup_dir) for backup_dir in out.glob("_top_*incomplete*")
    ] == [["0 2\t"]]
    assert run_reports() == [] and get_file_mtimes(out) == final_mtimes


def test_existing_output_is_rejected_and_not_overwritten(
    spark, lists, out, tmp_path, capsys
):
    write_lines(out / "part-00000", ["keep me"])
    assert run("mutual-friends", lists, out) == 1
    assert "already exists" in capsys.readouterr().err
    with pytest.raises(OutputExistsError):
        jobs.write_top_pairs_report(
            spark, lists, str(tmp_path / "new"), stage_path=str(out)
        )
    assert read_output_lines(out) == ["keep me"] and not (tmp_path / "new").exists()


def test_missing_input_is_reported(spark, out, tmp_path, capsys):
    assert run("mutual-friends", tmp_path / "nowhere", out) == 1
    assert "nowhere" in capsys.readouterr().err and not out.exists()


def test_strict_mode_fails_on_rejected_line(spark, lists, out):
    with pytest.raises(RejectedLinesError):
        jobs.write_mutual_friends_report(
            spark, lists, str(out), options=TextOptions(strict=True)
        )
    assert not out.exists()


def test_run_interrupted_after_write_publishes_nothing(spark, lists, out, monkeypatch):
    def interrupt(*_):
        raise SystemExit

    monkeypatch.setattr(InputStager, "set_aside", interrupt)
    with pytest.raises(SystemExit):
        jobs.write_pair_counts(spark, lists, str(out))
    assert not out.exists()


@pytest.mark.parametrize(
    "read", [reports.read_pair_counts, reports.read_mutual_friends]
)
def test_readers_reject_incomplete_output(spark, out, read):
    write_lines(out / "part-00000", ["0 1\t2"])
    with pytest.raises(IncompleteOutputError):
        read(spark, str(out))


def test_adjacency_repair_produces_valid_output_and_is_idempotent(
    spark, users, tmp_path
):
    dirty_path = write_lines(
        tmp_path / "dirty.txt", [*ADJACENCY_LINES, "12\t8,12", "+05\t6,6"]
    )
    assert run("repair", dirty_path, tmp_path / "once") == 0
    assert sorted(read_output_lines(tmp_path / "once")) == sorted(ADJACENCY_LINES)
    rerun_df = loads.repair_adjacency(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    )
    assert [(row[1], row[3]) for row in collect_sorted_rows(rerun_df)] == [
        (line, 0) for line in ADJACENCY_LINES
    ]
    violations_df = loads.check_graph(
        spark, str(tmp_path / "twice"), users, str(tmp_path / "faults")
    )
    assert collect_sorted_rows(violations_df) == []


def test_validation_reports_file_and_line_even_in_strict_mode(spark, lists, users, out):
    assert run("validate", lists, users, out, "--strict") == 1
    assert collect_sorted_rows(spark.read.parquet(str(out))) == [
        ("adjacency", f"file:{lists}/b.txt", 8, "bad_friend_id", "5\t4,abc"),
        ("profile", f"file:{users}", 1, "bad_user_id", "id,name"),
    ]


def test_query_command_writes_result_to_parquet(spark, odd_dir, out):
    assert run("query", "user_ages", odd_dir, out) == 0
    assert collect_sorted_rows(spark.read.parquet(str(out))) == collect_sorted_rows(
        run_sql(odd_dir, USER_AGES_SQL)
    )
