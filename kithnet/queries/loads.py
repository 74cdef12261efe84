"""Queries that load, validate and repair the text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.functions.lists import format_list
from kithnet.jobs import loads
from kithnet.operators import lists
from kithnet.operators.profiles import profile_differences
from kithnet.plans.staging import scratch_path
from kithnet.queries import inputs
from kithnet.queries.inputs import RESTORED_TEXT_OPTIONS
from kithnet.queries.sql_terms import (
    ENTRIES_CTE,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
    format_list_sql,
    with_ctes,
)
from kithnet.sources.dataset import read_table
from kithnet.sources.exports import parse_profile_lines


def adjacency_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the adjacency list files into a table with one row per user."""
    input_path = inputs.restore_adjacency_files(spark, data_dir)
    output_path = scratch_path(spark, "adjacency")
    return loads.load_adjacency(
        spark, input_path, output_path, options=RESTORED_TEXT_OPTIONS
    ).select(
        "user_id",
        format_list("friends").alias("friends"),
        F.expr("bigint(size(friends)) AS friend_count"),
        "line_count",
    )


ADJACENCY_SCAN_SQL = with_ctes(
    f"""
    SELECT user_id, {format_list_sql("friend_id", "friend_id")} AS friends,
           count(friend_id) AS friend_count, line_count
    FROM (SELECT user_id, count(*) AS line_count FROM accepted GROUP BY ALL)
    LEFT JOIN exported USING (user_id) GROUP BY ALL
    """,
    EXPORTED_LISTS_CTE,
)


def profile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile files into a table, keeping the last line for each user ID."""
    input_path = inputs.restore_profile_files(spark, data_dir)
    output_path = scratch_path(spark, "profiles")
    return loads.load_profiles(
        spark, input_path, output_path, options=RESTORED_TEXT_OPTIONS
    )


PROFILE_SCAN_SQL = with_ctes("SELECT * FROM exported_profiles", EXPORTED_PROFILES_CTE)


def friend_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the adjacency list files into a table of directed edges."""
    input_path = inputs.restore_adjacency_files(spark, data_dir)
    output_path = scratch_path(spark, "edges")
    return loads.load_edges(
        spark, input_path, output_path, options=RESTORED_TEXT_OPTIONS
    )


FRIEND_EDGES_LOAD_SQL = with_ctes("SELECT * FROM exported_edges", EXPORTED_LISTS_CTE)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines from both exports whose IDs cannot be parsed."""
    return loads.quarantine_lines(
        read_table(spark, data_dir, "adjacency_lines"),
        read_table(spark, data_dir, "profile_lines"),
        scratch_path(spark, "quarantine"),
    )


REJECTED_LINES_SQL = with_ctes(
    """
    SELECT 'adjacency' AS input_name, file_name, line_no, reason, line_text
    FROM list_lines WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'profile', file_name, line_no, 'bad_user_id', line_text
    FROM user_lines WHERE user_id IS NULL
    """,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
)


def graph_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreciprocated edges, self-loops, duplicates and missing profiles in the export."""
    profiles = parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    return lists.graph_violations(
        inputs.read_exported_adjacency(spark, data_dir), profiles
    )


GRAPH_VIOLATIONS_SQL = with_ctes(
    """
    SELECT 'one_sided' AS violation, user_id, friend_id FROM exported_edges WHERE NOT listed_back
    UNION ALL SELECT 'self_loop', user_id, friend_id FROM exported WHERE user_id = friend_id
    UNION ALL SELECT 'repeated_edge', user_id, friend_id FROM exported WHERE times_listed > 1
    UNION ALL
    SELECT 'repeated_user', user_id, NULL FROM accepted GROUP BY user_id HAVING count(*) > 1
    UNION ALL
    SELECT DISTINCT 'missing_profile', user_id, NULL
    FROM exported ANTI JOIN exported_profiles USING (user_id)
    """,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
)


def adjacency_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the adjacency list files with one line per user and only reciprocal edges."""
    input_path = inputs.restore_adjacency_files(spark, data_dir)
    output_path = scratch_path(spark, "clean-lists")
    return loads.repair_adjacency(
        spark, input_path, output_path, options=RESTORED_TEXT_OPTIONS
    )


ADJACENCY_REPAIR_SQL = with_ctes(
    """
    SELECT user_id, concat(user_id, chr(9), string_agg(kept, ',' ORDER BY kept)) AS line_text,
           count(kept) AS kept_count,
           (coalesce(sum(times_listed), 0) - count(kept))::BIGINT AS dropped_count
    FROM (SELECT DISTINCT user_id FROM accepted)
    LEFT JOIN (
        SELECT *, CASE WHEN listed_back AND user_id <> friend_id THEN friend_id END AS kept
        FROM exported_edges
    ) USING (user_id) GROUP BY user_id
    """,
    EXPORTED_LISTS_CTE,
)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges found in either the text export or the newer edge table, but not both."""
    exported_adjacency = inputs.read_exported_adjacency(spark, data_dir)
    return lists.reconcile(
        exported_adjacency, inputs.read_friend_links(spark, data_dir)
    )


EXPORT_RECONCILIATION_SQL = with_ctes(
    """
    SELECT user_id, friend_id, 'links' AS found_in, since AS first_listed_at
    FROM entries ANTI JOIN exported USING (user_id, friend_id)
    UNION ALL
    SELECT user_id, friend_id, 'text', NULL
    FROM exported ANTI JOIN entries USING (user_id, friend_id)
    """,
    EXPORTED_LISTS_CTE,
    ENTRIES_CTE,
)


def profile_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account and field differences between the text export and the newer profile table."""
    exported_profiles = inputs.read_exported_profiles(spark, data_dir)
    return profile_differences(exported_profiles, inputs.profiles(spark, data_dir))


PROFILE_RECONCILIATION_SQL = with_ctes(
    """
    SELECT * FROM (
        SELECT user_id, unnest(['name', 'address', 'state', 'birth_date']) AS difference,
               unnest([e.name, e.address, e.state, e.birth_date]) AS old_value,
               nullif(unnest([p.name, p.address, p.state, p.birth_date]), '') AS new_value
        FROM exported_profiles e JOIN user_profiles p USING (user_id)
    ) WHERE old_value IS DISTINCT FROM new_value
    UNION ALL
    SELECT user_id, 'added', NULL, NULL
    FROM user_profiles ANTI JOIN exported_profiles USING (user_id)
    UNION ALL
    SELECT user_id, 'removed', NULL, NULL
    FROM exported_profiles ANTI JOIN user_profiles USING (user_id)
    """,
    EXPORTED_PROFILES_CTE,
)
