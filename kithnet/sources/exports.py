"""Parsers and readers for the two text exports: adjacency lists and user profiles.

An adjacency line contains a user id, whitespace and an optional comma-separated list of friend
ids; trailing content is ignored. A profile line is comma-separated without quoting or trimming.
Blank lines are skipped, and a malformed id causes the entire line to be rejected.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.errors import RejectedLinesError
from kithnet.functions.ids import all_ids_valid, parse_id, parse_id_list
from kithnet.plans.staging import materialize_to_path, scratch_path
from kithnet.sources.lines import read_lines, source_file_name

log = logging.getLogger(__name__)

# Zero-based index of each field in a profile line. The user id is at index 0.
PROFILE_FIELDS = {"name": 1, "address": 3, "state": 5, "birth_date": 9}

# Formats a ``(user_id, friends)`` row as a normalized adjacency line.
ADJACENCY_LINE_EXPR = (
    r"concat(user_id, '\t', array_join(cast(friends AS array<string>), ','))"
)

REJECTED_FOLDER = "_rejected"

_NOT_BLANK = r"line_text RLIKE r'\S'"
_REJECTION_EXPR = (
    "if(reason IS NULL, NULL, struct(file_name, reason, line_text)) AS rejection"
)


@dataclass(frozen=True)
class TextOptions:
    """Options for reading text inputs.

    ``strict`` fails the run on any rejected line. ``line_end`` sets a single line separator;
    by default LF, CR and CRLF are all recognized.
    """

    strict: bool = False
    line_end: str | None = None


def parse_adjacency_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``user_id``, ``friends`` and ``reason``, which is null unless the line is rejected."""
    tokens_df = lines_df.filter(_NOT_BLANK).selectExpr(
        "*",
        r"regexp_extract(line_text, r'\A\s*(\S+)') AS user_text",
        r"regexp_extract(line_text, r'\A\s*\S+\s*(\S*)') AS list_text",
    )
    parsed_df = tokens_df.select(
        *lines_df.columns,
        parse_id("user_text").alias("user_id"),
        parse_id_list("list_text").alias("friends"),
    )
    reason = F.when(F.isnull("user_id"), "bad_user_id")
    return parsed_df.withColumn(
        "reason", reason.when(~all_ids_valid("friends"), "bad_friend_id")
    )


def parse_profile_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``user_id``, the profile fields (null if empty or missing) and ``reason``."""
    fields_df = lines_df.filter(_NOT_BLANK).select(
        "*",
        F.expr("split(line_text, ',') AS fields"),
        parse_id("substring_index(line_text, ',', 1)").alias("user_id"),
    )
    return fields_df.selectExpr(
        *lines_df.columns,
        "user_id",
        *(
            f"nullif(get(fields, {index}), '') AS {name}"
            for name, index in PROFILE_FIELDS.items()
        ),
        "if(user_id IS NULL, 'bad_user_id', NULL) AS reason",
    )


def get_latest_profiles(parsed_df: DataFrame, position: str = "position") -> DataFrame:
    """Deduplicate profiles, keeping each user's last accepted line by file name and ``position``."""
    latest_expr = f"max_by(struct({', '.join(PROFILE_FIELDS)}), struct(file_name, {position})) AS last"
    return (
        parsed_df.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr(latest_expr), F.expr("count(*) AS line_count"))
        .select("user_id", "last.*", "line_count")
    )


class InputStager:
    """Parses a job's text inputs, materializes each once, and tracks their rejected lines.

    Inputs are staged as scratch tables, unless a single-input job specifies a ``stage_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: TextOptions = TextOptions(),
        stage_path: str | None = None,
    ):
        self.spark = spark
        self.options = options
        self.rejected: dict[str, DataFrame] = {}
        self._stage_path = stage_path

    def adjacency(self, path: str, *extra_cols: str) -> DataFrame:
        """Return ``(user_id, friends)`` for each accepted line. A user may have multiple rows.

        ``extra_cols`` are additional columns to keep from :func:`~kithnet.sources.lines.read_lines`.
        """
        return self.adjacency_of(self._lines(path), *extra_cols)

    def adjacency_of(self, lines_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Like :meth:`adjacency`, but for a DataFrame with ``file_name`` and ``line_text``."""
        parsed_df = parse_adjacency_lines(lines_df)
        return self._screen(
            "adjacency",
            parsed_df.selectExpr("user_id", "friends", *extra_cols, _REJECTION_EXPR),
        )

    def profiles(self, path: str) -> DataFrame:
        """Return ``(user_id, name, address, state, birth_date, line_count)``, one row per user."""
        parsed_df = parse_profile_lines(self._lines(path))
        rejected_df = parsed_df.filter("user_id IS NULL").selectExpr(_REJECTION_EXPR)
        combined_df = get_latest_profiles(parsed_df).unionByName(
            rejected_df, allowMissingColumns=True
        )
        return self._screen("profile", combined_df)

    def profile_lines(self, path: str) -> DataFrame:
        """Return ``(user_id, file_name, position, line_text)`` for each accepted line."""
        columns = ["user_id", "file_name", "position", "line_text", _REJECTION_EXPR]
        return self._screen(
            "profile", parse_profile_lines(self._lines(path)).selectExpr(*columns)
        )

    def set_aside(self, output_path: str) -> None:
        """Write the rejected lines as Parquet to ``<output_path>/_rejected/<input_name>``."""
        for input_name, rejected_df in self.rejected.items():
            rejected_df.write.parquet(f"{output_path}/{REJECTED_FOLDER}/{input_name}")

    def _lines(self, path: str) -> DataFrame:
        return read_lines(self.spark, path, self.options.line_end)

    def _screen(self, input_name: str, parsed_df: DataFrame) -> DataFrame:
        staged_df = materialize_to_path(
            parsed_df, self._stage_path or scratch_path(self.spark, input_name)
        )
        rejected_df = staged_df.filter("rejection.reason IS NOT NULL").select(
            "rejection.*"
        )
        if (self.options.strict or log.isEnabledFor(logging.INFO)) and (
            rejected_count := rejected_df.count()
        ):
            if self.options.strict:
                raise RejectedLinesError(
                    f"{rejected_count} {input_name} lines have unreadable ids"
                )
            log.info(
                "%d %s lines have unreadable ids and are set aside",
                rejected_count,
                input_name,
            )
        self.rejected[input_name] = rejected_df.withColumn(
            "file_name", source_file_name("file_name")
        )
        return get_accepted_rows(staged_df)


def get_accepted_rows(staged_df: DataFrame) -> DataFrame:
    """Return the rows staged by an :class:`InputStager`, excluding rejected lines."""
    return staged_df.filter("rejection.reason IS NULL").drop("rejection")


def read_adjacency(
    spark: SparkSession, path: str, options: TextOptions = TextOptions(strict=True)
) -> DataFrame:
    """Read adjacency lists from ``path``. Strict by default, as rejected lines are not quarantined."""
    return InputStager(spark, options).adjacency(path)


def read_profiles(
    spark: SparkSession, path: str, options: TextOptions = TextOptions(strict=True)
) -> DataFrame:
    """Read profiles from ``path``. Strict by default, as rejected lines are not quarantined."""
    return InputStager(spark, options).profiles(path).drop("line_count")


def read_rejected(spark: SparkSession, output_path: str, input_name: str) -> DataFrame:
    """Read a job's rejected 'adjacency' or 'profile' lines as ``(file_name, reason, line_text)``."""
    return spark.read.parquet(f"{output_path}/{REJECTED_FOLDER}/{input_name}")
