"""Command-line interface: run ``python -m kithnet <job> <paths...>`` or use ``spark-submit``.

Exit status: 0 on success, 1 if the job fails and 2 for invalid arguments.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from kithnet.errors import KithnetError
from kithnet.jobs import accounts, loads, publications, reports
from kithnet.queries.catalog import QUERIES
from kithnet.session import build_session
from kithnet.sources.exports import TextOptions
from kithnet.sources.folders import publish_folder


class Command(NamedTuple):
    job: Callable[..., object]
    summary: str
    positionals: tuple[str, ...]
    flags: tuple[str, ...] = ("--strict",)


def save_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run the named query on a data folder and publish its result as Parquet."""
    with publish_folder(spark, output_path) as temp_path:
        QUERIES[name](spark, data_dir).write.parquet(temp_path)


ARGUMENTS = {
    "adjacency_path": {"help": "friend-list text: one file or a folder"},
    "profile_path": {"help": "user text: one file or a folder"},
    "changes_path": {"help": "Parquet log of profile changes"},
    "links_table": {"help": "Parquet table of list entries"},
    "profiles_table": {"help": "Parquet table of profiles"},
    "audit_path": {
        "help": "folder for the rejected lines and the counts of what was removed"
    },
    "alias_path": {
        "help": "folder for the table from ids to aliases, outside the release"
    },
    "secret": {"help": "what shuffles the aliases; @FILE reads it from a file"},
    "stage_path": {"help": "folder of the intermediate result"},
    "output_path": {"help": "folder to write"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of the network's Parquet tables"},
    "--strict": {
        "action": "store_true",
        "help": "fail on any line with an unreadable id",
    },
    "--ordered": {
        "action": "store_true",
        "help": "sort across the files, not just within each",
    },
    "--drop-unknown": {
        "action": "store_true",
        "help": "skip users with no friend of known age",
    },
    "--as-of-year": {
        "type": int,
        "help": "year to count ages in (default: the current one)",
    },
    "--stop-after": {
        "type": int,
        "help": "stop when this many reports have been written",
    },
    "--shards": {"type": int, "default": 16, "help": "number of shards (default: 16)"},
    "-k": {"type": int, "default": 10, "help": "number of places (default: 10)"},
}

COMMANDS = {
    "mutual-friends": Command(
        reports.write_mutual_friends_report,
        "report the friends that every two friends have in common",
        ("adjacency_path", "output_path"),
        ("--ordered", "--strict"),
    ),
    "top-pairs": Command(
        reports.write_top_pairs_report,
        "report the friendships with the most mutual friends",
        ("adjacency_path", "output_path", "stage_path"),
        ("-k", "--strict"),
    ),
    "mutual-profiles": Command(
        reports.write_mutual_profiles_report,
        "report the names and states of mutual friends",
        ("adjacency_path", "output_path", "stage_path", "profile_path"),
        ("--ordered", "--strict"),
    ),
    "oldest-youngest-friend": Command(
        reports.write_age_report,
        "report the users whose youngest friend is oldest",
        ("adjacency_path", "profile_path", "output_path"),
        ("-k", "--as-of-year", "--drop-unknown", "--strict"),
    ),
    "all-reports": Command(
        reports.write_all_reports,
        "write the four reports, or finish a run that was stopped",
        ("adjacency_path", "profile_path", "output_path"),
        ("-k", "--as-of-year", "--stop-after", "--strict"),
    ),
    "pair-counts": Command(
        reports.write_pair_counts,
        "store every friendship's number of mutual friends",
        ("adjacency_path", "output_path"),
    ),
    "rank-counts": Command(
        reports.rank_stored_counts,
        "report the top pairs from stored counts",
        ("stage_path", "output_path"),
        ("-k",),
    ),
    "load-adjacency": Command(
        loads.load_adjacency, "load one row per user", ("adjacency_path", "output_path")
    ),
    "load-edges": Command(
        loads.load_edges,
        "load one row per list entry",
        ("adjacency_path", "output_path"),
    ),
    "load-profiles": Command(
        loads.load_profiles, "load one row per profile", ("profile_path", "output_path")
    ),
    "validate": Command(
        loads.validate_exports,
        "quarantine the lines whose ids can't be read",
        ("adjacency_path", "profile_path", "output_path"),
    ),
    "check-graph": Command(
        loads.check_graph,
        "list one-sided, repeated and self entries, and missing profiles",
        ("adjacency_path", "profile_path", "output_path"),
    ),
    "repair": Command(
        loads.repair_adjacency,
        "rewrite the lists with only two-sided entries",
        ("adjacency_path", "output_path"),
    ),
    "erase": Command(
        accounts.erase_accounts,
        "rewrite both text inputs without the deleted accounts",
        ("adjacency_path", "profile_path", "changes_path", "output_path", "audit_path"),
    ),
    "consolidate": Command(
        accounts.consolidate_accounts,
        "fold each person's duplicate accounts into one",
        ("links_table", "profiles_table", "output_path"),
        (),
    ),
    "release": Command(
        publications.publish_anonymized_network,
        "publish the network under aliases, with rare profiles hidden",
        ("links_table", "profiles_table", "output_path", "alias_path", "secret"),
        ("--as-of-year",),
    ),
    "shard": Command(
        publications.shard_network,
        "store the friend lists in evenly loaded shards that keep friends together",
        ("links_table", "output_path"),
        ("--shards",),
    ),
    "query": Command(
        save_query,
        "save any query's result as Parquet",
        ("name", "data_dir", "output_path"),
        (),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    job_args = vars(_build_parser().parse_args(argv))
    command = COMMANDS[job_args.pop("job")]
    if "strict" in job_args:
        job_args["options"] = TextOptions(strict=job_args.pop("strict"))
    logging.basicConfig(format="kithnet: %(message)s")
    logging.getLogger("kithnet").setLevel(logging.INFO)
    try:
        command.job(build_session(), **job_args)
    except (KithnetError, PySparkException, Py4JJavaError) as error:
        print(f"kithnet: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithnet",
        description="Reports on friend lists.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        for argument in command.positionals + command.flags:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser
