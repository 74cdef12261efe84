"""Readers that load query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.operators.graph import FriendGraph
from kithnet.plans.staging import scratch_path
from kithnet.sources.dataset import read_table
from kithnet.sources.exports import (
    InputStager,
    TextOptions,
    get_latest_profiles,
    parse_profile_lines,
)
from kithnet.sources.lines import restore_unordered, restore_in_order

# The tables are a snapshot of the network at the start of this year.
AS_OF_YEAR = 2020

# Restored exports use LF line endings, so a carriage return is treated as line content.
RESTORED_TEXT_OPTIONS = TextOptions(line_end="\n")


def read_friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_links")


def read_friend_graph(
    spark: SparkSession, data_dir: str, dated: bool = False
) -> FriendGraph:
    return FriendGraph.from_links(read_friend_links(spark, data_dir), dated)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def read_pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_requests")


def friend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_changes")


def read_exported_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the archived adjacency list export."""
    return InputStager(spark).adjacency_of(
        read_table(spark, data_dir, "adjacency_lines")
    )


def read_exported_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest profile for each user from the archived profile export."""
    parsed_profiles = parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    return get_latest_profiles(parsed_profiles, position="line_no")


def restore_adjacency_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived adjacency list export as text files and return their directory."""
    path = scratch_path(spark, "friend-lists")
    restore_unordered(read_table(spark, data_dir, "adjacency_lines"), path)
    return path


def restore_profile_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived profile export as text files and return their directory."""
    path = scratch_path(spark, "user-file")
    restore_in_order(read_table(spark, data_dir, "profile_lines"), path)
    return path
