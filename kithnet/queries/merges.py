"""Queries that incrementally update stored tables from change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.jobs.stores import (
    DerivedStore,
    LatestChangeStore,
    LinkStore,
    MutualCountStore,
    ProfileHistoryStore,
    ProfileStore,
)
from kithnet.plans.staging import scratch_path
from kithnet.queries import inputs
from kithnet.queries.sql_terms import (
    ENTRIES_CTE,
    FRIENDS_CTE,
    MERGED_ENTRIES_CTE,
    MERGED_PROFILES_CTE,
    with_ctes,
)
from kithnet.sources.dataset import read_table


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all profile upserts and deletes in two batches and return the current profiles."""
    store = ProfileStore(spark, scratch_path(spark, "store"))
    store.start_with(inputs.profiles(spark, data_dir))
    _apply_in_two_batches(store, read_table(spark, data_dir, "profile_changes"))
    return store.read()


PROFILE_UPSERT_SQL = with_ctes("SELECT * FROM new_profiles", MERGED_PROFILES_CTE)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge profile changes in two batches and return the full SCD Type 2 history."""
    store = ProfileHistoryStore(spark, scratch_path(spark, "store"))
    store.start_with(inputs.profiles(spark, data_dir))
    _apply_in_two_batches(store, read_table(spark, data_dir, "profile_changes"))
    return store.read()


PROFILE_HISTORY_SQL = """
    WITH edits AS (
        SELECT user_id, changed_at AT TIME ZONE 'UTC' AS since,
               if(change_kind = 'upsert', [name, address, state, birth_date], NULL) AS fields
        FROM profile_changes WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
        UNION ALL SELECT user_id, NULL, [name, address, state, birth_date] FROM user_profiles
    ), turns AS (
        FROM edits QUALIFY fields IS DISTINCT FROM
            lag(fields) OVER (PARTITION BY user_id ORDER BY since NULLS FIRST)
    )
    SELECT user_id, (count(fields) OVER life)::INT AS version, fields[1] AS name,
           fields[2] AS address, fields[3] AS state, fields[4] AS birth_date,
           since AS valid_from, lead(since) OVER life AS valid_to
    FROM turns WINDOW life AS (PARTITION BY user_id ORDER BY since NULLS FIRST)
    QUALIFY fields IS NOT NULL
"""


def friend_links_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edge additions and removals in two batches and return the current edges."""
    store = LinkStore(spark, scratch_path(spark, "store"))
    store.start_with(inputs.read_friend_links(spark, data_dir))
    _apply_in_two_batches(store, inputs.friend_changes(spark, data_dir))
    return store.read()


FRIEND_LINKS_MERGE_SQL = with_ctes(
    "SELECT user_id, friend_id, change_id FROM merged WHERE present",
    ENTRIES_CTE,
    MERGED_ENTRIES_CTE,
)


def mutual_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log and return the stored mutual friend counts that changed."""
    store = MutualCountStore(spark, scratch_path(spark, "store"))
    store.start_with(inputs.read_friend_links(spark, data_dir))
    store.apply(inputs.friend_changes(spark, data_dir))
    return store.changed_since(0)


MUTUAL_COUNTS_REFRESH_SQL = with_ctes(
    """
    SELECT user_a, user_b, counts.mutual_count AS old_count, new_counts.mutual_count AS new_count
    FROM counts FULL JOIN new_counts USING (user_a, user_b)
    WHERE old_count IS DISTINCT FROM new_count
    """,
    FRIENDS_CTE,
    MERGED_ENTRIES_CTE,
)


def _apply_in_two_batches(
    store: LatestChangeStore | DerivedStore, changes: DataFrame
) -> None:
    """Split the log at the approximate median change ID and merge the batches in arrival order."""
    (median_change_id,) = changes.selectExpr(
        "ifnull(percentile_approx(change_id, 0.5), 0)"
    ).first()
    in_first_batch = F.expr(f"ifnull(change_id <= {median_change_id}L, false)")
    store.apply(changes.filter(in_first_batch))
    store.apply(changes.filter(~in_first_batch))
