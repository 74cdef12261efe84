"""Jobs that load, validate and repair the text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.errors import RejectedLinesError
from kithnet.jobs.text_job import text_job
from kithnet.operators import lists
from kithnet.plans.staging import materialize_to_path
from kithnet.sources.exports import (
    ADJACENCY_LINE_EXPR,
    TextOptions,
    parse_adjacency_lines,
    parse_profile_lines,
)
from kithnet.sources.folders import publish_folder
from kithnet.sources.lines import read_numbered_lines


def load_adjacency(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> DataFrame:
    """Write and return the Parquet table ``(user_id, friends, line_count)``."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        adjacency = lists.merge_lists(stager.adjacency(adjacency_path))
        adjacency.write.parquet(temp_path)
    return spark.read.schema(adjacency.schema).parquet(output_path)


def load_edges(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> DataFrame:
    """Write and return the Parquet table ``(user_id, friend_id, times_listed, listed_back)``."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        edges = lists.counted_edges(stager.adjacency(adjacency_path))
        edges.write.parquet(temp_path)
    return spark.read.schema(edges.schema).parquet(output_path)


def load_profiles(
    spark: SparkSession,
    profile_path: str,
    output_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> DataFrame:
    """Write and return the Parquet table of profiles, keeping the last line for each id."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        profiles = stager.profiles(profile_path)
        profiles.write.parquet(temp_path)
    return spark.read.schema(profiles.schema).parquet(output_path)


def check_graph(
    spark: SparkSession,
    adjacency_path: str,
    profile_path: str,
    output_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> DataFrame:
    """Write and return the Parquet table of :func:`~kithnet.operators.lists.graph_violations`."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        adjacency = stager.adjacency(adjacency_path)
        profiles = stager.profiles(profile_path)
        violations = lists.graph_violations(adjacency, profiles)
        violations.write.parquet(temp_path)
    return spark.read.schema(violations.schema).parquet(output_path)


def repair_adjacency(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> DataFrame:
    """Write adjacency lists as text, with one line per user and only reciprocal edges.

    Returns ``(user_id, line_text, kept_count, dropped_count)`` for the lines written. This table
    is also saved under ``<output_path>/_repairs``.
    """
    with text_job(spark, output_path, options) as (stager, temp_path):
        repaired = lists.repair_lists(stager.adjacency(adjacency_path)).selectExpr(
            "user_id",
            f"{ADJACENCY_LINE_EXPR} AS line_text",
            "bigint(size(friends)) AS kept_count",
            "dropped_count",
        )
        materialize_to_path(repaired, f"{temp_path}/_repairs").select(
            "line_text"
        ).write.mode("append").text(temp_path)
    return spark.read.schema(repaired.schema).parquet(f"{output_path}/_repairs")


def quarantine_lines(
    adjacency_lines: DataFrame,
    profile_lines: DataFrame,
    output_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write and return rejected lines as ``(input_name, file_name, line_no, reason, line_text)``.

    In ``strict`` mode, any rejected lines fail the job after they are written for inspection.
    """
    spark = adjacency_lines.sparkSession
    columns = ["file_name", "line_no", "reason", "line_text"]
    rejected = (
        parse_adjacency_lines(adjacency_lines)
        .selectExpr("'adjacency' AS input_name", *columns)
        .union(parse_profile_lines(profile_lines).selectExpr("'profile'", *columns))
        .filter("reason IS NOT NULL")
    )
    with publish_folder(spark, output_path) as temp_path:
        rejected.write.parquet(temp_path)
    quarantined = spark.read.schema(rejected.schema).parquet(output_path)
    if strict and (count := quarantined.count()):
        raise RejectedLinesError(
            f"{count} lines have unreadable ids; see {output_path}"
        )
    return quarantined


def validate_exports(
    spark: SparkSession,
    adjacency_path: str,
    profile_path: str,
    output_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> DataFrame:
    """Read both text exports and run :func:`quarantine_lines` on them."""
    return quarantine_lines(
        read_numbered_lines(spark, adjacency_path, options.line_end),
        read_numbered_lines(spark, profile_path, options.line_end),
        output_path,
        strict=options.strict,
    )
