"""Fixed schemas and readers for the Parquet tables of a social network dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
_PROFILE_SCHEMA = "name string, address string, state string, birth_date string"

SCHEMAS = {
    "adjacency_lines": _LINES_SCHEMA,
    "profile_lines": _LINES_SCHEMA,
    "friend_links": "user_id bigint, friend_id bigint, listed_at timestamp",
    "user_profiles": f"user_id bigint, {_PROFILE_SCHEMA}",
    "friend_changes": (
        "change_id bigint, user_id bigint, friend_id bigint, change_kind string,"
        " changed_at timestamp, received_at timestamp"
    ),
    "profile_changes": (
        f"change_id bigint, user_id bigint, change_kind string, {_PROFILE_SCHEMA}, changed_at timestamp"
    ),
    "pair_requests": "request_id bigint, user_id bigint, other_id bigint, requested_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
