"""Queries that erase deleted accounts and merge duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.jobs import accounts
from kithnet.plans.staging import scratch_path
from kithnet.queries import inputs
from kithnet.queries.friendships import DUPLICATE_ACCOUNTS_SQL
from kithnet.queries.inputs import RESTORED_TEXT_OPTIONS
from kithnet.queries.sql_terms import (
    ENTRIES_CTE,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
    MERGED_PROFILES_CTE,
    with_ctes,
)
from kithnet.sources.dataset import table_path


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted accounts from the adjacency and profile exports and return their lines."""
    input_paths = inputs.restore_adjacency_files(
        spark, data_dir
    ), inputs.restore_profile_files(spark, data_dir)
    changes_path = table_path(data_dir, "profile_changes")
    output_path = scratch_path(spark, "erased")
    audit_path = scratch_path(spark, "audit")
    accounts.erase_accounts(
        spark,
        *input_paths,
        changes_path,
        output_path,
        audit_path,
        options=RESTORED_TEXT_OPTIONS,
    )
    adjacency, profiles = accounts.read_rewritten_exports(spark, output_path)
    return adjacency.selectExpr(
        "'adjacency' AS input_name", "user_id", "line_text"
    ).union(profiles.selectExpr("'profile'", "user_id", "line_text"))


ACCOUNT_ERASURE_SQL = with_ctes(
    """
    SELECT 'adjacency' AS input_name, user_id, concat(user_id, chr(9),
           array_to_string([id FOR id IN friends IF NOT list_contains(ids, id)], ',')) AS line_text
    FROM accepted, erased WHERE NOT list_contains(ids, user_id)
    UNION ALL
    SELECT 'profile', user_id, line_text FROM user_lines, erased
    WHERE user_id IS NOT NULL AND NOT list_contains(ids, user_id)
    """,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
    MERGED_PROFILES_CTE,
    """erased AS (
        SELECT coalesce(list(user_id), []) AS ids FROM deciding_edits WHERE change_kind = 'delete'
    )""",
)


def account_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's duplicate accounts and return the resulting friend list entries."""
    table_paths = (
        table_path(data_dir, name) for name in ("friend_links", "user_profiles")
    )
    return accounts.consolidate_accounts(
        spark, *table_paths, scratch_path(spark, "consolidated")
    )


ACCOUNT_CONSOLIDATION_SQL = with_ctes(
    """
    SELECT * FROM (
        SELECT coalesce(a.survivor, user_id) AS user_id,
               coalesce(b.survivor, friend_id) AS friend_id,
               min(since) AS listed_at, count(*) AS entry_count
        FROM entries
        LEFT JOIN survivors a ON a.id = user_id LEFT JOIN survivors b ON b.id = friend_id
        GROUP BY ALL
    ) WHERE user_id <> friend_id
    """,
    ENTRIES_CTE,
    f"matches AS ({DUPLICATE_ACCOUNTS_SQL})",
    """steps AS (
        SELECT unnest([user_a, user_b]) AS id, unnest([user_b, user_a]) AS other FROM matches
    ), joined AS (
        FROM steps UNION SELECT j.id, s.other FROM joined j JOIN steps s ON s.id = j.other
    ), survivors AS (
        SELECT id, min(other) AS survivor FROM joined GROUP BY id
    )""",
)
