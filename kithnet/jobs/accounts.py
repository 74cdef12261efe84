"""Jobs that rewrite a network's files to erase deleted accounts or merge duplicate ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithnet.errors import ErasureError
from kithnet.jobs.restarts import ensure_complete
from kithnet.jobs.text_job import text_job
from kithnet.operators import accounts
from kithnet.operators.graph import FriendGraph
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize
from kithnet.sources.dataset import read_with_schema
from kithnet.sources.exports import (
    ADJACENCY_LINE_EXPR,
    TextOptions,
    parse_adjacency_lines,
    parse_profile_lines,
)
from kithnet.sources.folders import publish_folder
from kithnet.sources.lines import read_lines, write_in_order


def erase_accounts(
    spark: SparkSession,
    adjacency_path: str,
    profile_path: str,
    changes_path: str,
    output_path: str,
    audit_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> None:
    """Rewrite both exports without accounts whose final state in the change log is deleted.

    Writes the text folders ``adjacency`` and ``profile`` under ``output_path``, which is published
    only after they are read back and verified. Rejected lines may reference erased accounts, so
    they are written to ``audit_path``, along with the ``removed`` table from
    :func:`~kithnet.operators.accounts.count_account_references`.
    """
    with (
        publish_folder(spark, output_path) as temp_path,
        text_job(spark, audit_path, options) as (stager, audit_temp_path),
    ):
        changes = read_with_schema(spark, changes_path, "profile_changes")
        deleted_ids = materialize(accounts.deleted_accounts(changes), "erased")
        adjacency = stager.adjacency(adjacency_path, "position")
        profile_lines = stager.profile_lines(profile_path)

        retained_adjacency = accounts.lists_without(adjacency, deleted_ids).selectExpr(
            ADJACENCY_LINE_EXPR
        )
        retained_adjacency.write.text(f"{temp_path}/adjacency")
        retained_profiles = skew_join(
            profile_lines, deleted_ids, "user_id", "left_anti"
        )
        write_in_order(
            retained_profiles, f"{temp_path}/profile", "file_name", "position"
        )
        accounts.count_account_references(
            adjacency, profile_lines, deleted_ids
        ).write.parquet(f"{audit_temp_path}/removed")

        remaining_refs = accounts.count_account_references(
            *read_rewritten_exports(spark, temp_path), deleted_ids
        )
        if count := remaining_refs.filter(
            "adjacency_lines + profile_lines + entries_elsewhere > 0"
        ).count():
            raise ErasureError(
                f"{count} erased accounts are still named in the rewritten files"
            )


def read_rewritten_exports(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read and parse the adjacency and profile lines written by :func:`erase_accounts`."""
    adjacency_lines, profile_lines = (
        read_lines(spark, f"{path}/{name}", "\n") for name in ("adjacency", "profile")
    )
    return parse_adjacency_lines(adjacency_lines), parse_profile_lines(profile_lines)


def consolidate_accounts(
    spark: SparkSession, links_table: str, profiles_table: str, output_path: str
) -> DataFrame:
    """Merge each person's duplicate accounts into the one with the smallest id.

    Writes the tables ``survivors``, ``profiles`` and ``links`` under ``output_path`` and returns
    ``links``. A restarted run reuses any tables that are already complete.
    """
    links = read_with_schema(spark, links_table, "friend_links")
    profiles = read_with_schema(spark, profiles_table, "user_profiles")

    def get_or_create_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        path = f"{output_path}/{name}"
        ensure_complete(
            spark, path, lambda temp_path: build_df().write.parquet(temp_path)
        )
        return spark.read.parquet(path)

    graph = FriendGraph.from_links(links)
    survivor_mapping = get_or_create_table(
        "survivors", lambda: accounts.survivors(graph, profiles)
    )
    get_or_create_table(
        "profiles", lambda: profiles.join(survivor_mapping, "user_id", "left_anti")
    )
    return get_or_create_table(
        "links", lambda: accounts.remap_merged_links(links, survivor_mapping)
    )
