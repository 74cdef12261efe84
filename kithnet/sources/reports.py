"""Layouts, readers and a shared writer for text reports of ``key<TAB>value`` lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.functions.lists import (
    parse_formatted_ids,
    format_list,
    format_profile_list,
)
from kithnet.sources.folders import Folder
from kithnet.sources.lines import read_lines

# Sentinel written to the age report when none of a user's friends has a known age.
UNKNOWN_AGE = 9223372036854775807

_PAIR_KEY = "concat(user_a, ' ', user_b)"
_PAIR_FROM_KEY_EXPRS = (
    "bigint(substring_index(key, ' ', 1)) AS user_a",
    "bigint(substring_index(key, ' ', -1)) AS user_b",
)


@dataclass(frozen=True)
class ReportLayout:
    """The line format of a report's rows. A ``ranked`` report is a top-k list with a ``place`` column."""

    key: str
    value: Callable[[], Column]
    ranked: bool = False


MUTUAL_FRIENDS = ReportLayout(_PAIR_KEY, lambda: format_list("mutual_friends"))
MUTUAL_PROFILES = ReportLayout(
    _PAIR_KEY, lambda: format_profile_list("mutual_profiles")
)
PAIR_COUNTS = ReportLayout(_PAIR_KEY, lambda: F.expr("string(mutual_count)"))
TOP_PAIRS = ReportLayout(_PAIR_KEY, PAIR_COUNTS.value, ranked=True)
AGE_RANKING = ReportLayout(
    "string(user_id)",
    lambda: F.expr(
        f"concat(ifnull(address, ''), ',', ifnull(min_friend_age, {UNKNOWN_AGE}))"
    ),
    ranked=True,
)


def write_text(
    df: DataFrame, path: str, layout: ReportLayout, ordered: bool = False
) -> None:
    """Write ``df`` as a text report to the directory ``path``, which must not exist.

    A ranked report is written as one file in rank order. Other reports are written as multiple
    files, each sorted lexicographically by key ('0 10' before '0 2'). ``ordered`` sorts globally
    across files, at the cost of a shuffle.
    """
    folder = Folder(df.sparkSession, path)
    folder.require_absent()
    lines_df = df.withColumn(
        "line", F.concat_ws("\t", F.expr(layout.key), layout.value())
    )
    if layout.ranked:
        lines_df = lines_df.repartition(1).sortWithinPartitions("place")
    else:
        # A tab sorts before any character in a key, so sorting by line also sorts by key.
        lines_df = (
            lines_df.orderBy("line")
            if ordered
            else lines_df.sortWithinPartitions("line")
        )
    lines_df.select("line").write.text(folder.path)
    folder.mark_complete()


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a report, failing if the directory has no success marker."""
    Folder(spark, path).require_complete()
    return read_lines(spark, path, line_end="\n")


def read_pair_report(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """Read any pair report as ``(user_a, user_b, <value_col>)``, leaving the value unparsed."""
    return _read_key_values(spark, path).selectExpr(
        *_PAIR_FROM_KEY_EXPRS, f"value AS {value_col}"
    )


def read_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``PAIR_COUNTS`` report as ``(user_a, user_b, mutual_count)``."""
    raw_df = read_pair_report(spark, path, "value")
    return raw_df.selectExpr("user_a", "user_b", "bigint(value) AS mutual_count")


def read_mutual_friends(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``MUTUAL_FRIENDS`` report as ``(user_a, user_b, mutual_friends)``."""
    raw_df = read_pair_report(spark, path, "mutual_friends")
    return raw_df.withColumn("mutual_friends", parse_formatted_ids("mutual_friends"))


def read_top_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``TOP_PAIRS`` report as ``(place, user_a, user_b, mutual_count)``."""
    return _read_ranked_lines(spark, path).selectExpr(
        "place", *_PAIR_FROM_KEY_EXPRS, "bigint(value) AS mutual_count"
    )


def read_age_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``AGE_RANKING`` report as ``(place, user_id, address, min_friend_age)``."""
    return _read_ranked_lines(spark, path).selectExpr(
        "place",
        "bigint(key) AS user_id",
        "nullif(regexp_extract(value, '(?s)(.*),'), '') AS address",
        f"nullif(bigint(substring_index(value, ',', -1)), {UNKNOWN_AGE}) AS min_friend_age",
    )


def _read_key_values(spark: SparkSession, path: str) -> DataFrame:
    return read_report_lines(spark, path).selectExpr(
        "position",
        r"substring_index(line_text, '\t', 1) AS key",
        r"substring(line_text, instr(line_text, '\t') + 1) AS value",
    )


def _read_ranked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a top-k report and number them in file order."""
    lines_df = _read_key_values(spark, path)
    return lines_df.selectExpr(
        "row_number() OVER (ORDER BY position) AS place", "key", "value"
    )
