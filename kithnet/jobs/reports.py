"""Jobs that build the four text reports from the text exports.

Every job refuses to overwrite an existing output folder, raises on failure, and publishes its
output only when complete. Rejected input lines are published with it, under ``_rejected``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithnet.jobs.restarts import ensure_complete
from kithnet.jobs.text_job import text_job
from kithnet.operators import ages, mutual
from kithnet.plans.skew import Hubs
from kithnet.sources import reports
from kithnet.sources.exports import InputStager, TextOptions, get_accepted_rows
from kithnet.sources.folders import Folder, publish_folder

REPORT_NAMES = (
    "mutual_friends_report",
    "top_mutual_pairs_report",
    "mutual_profiles_report",
    "oldest_youngest_friend_report",
)


def write_mutual_friends_report(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    *,
    ordered: bool = False,
    options: TextOptions = TextOptions(),
) -> None:
    """Write ``a b<TAB>[id, id]`` for every pair of users who list each other."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        mutual_friends = mutual.mutual_friends(stager.adjacency(adjacency_path))
        reports.write_text(mutual_friends, temp_path, reports.MUTUAL_FRIENDS, ordered)


def write_pair_counts(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    *,
    options: TextOptions = TextOptions(),
) -> None:
    """Write ``a b<TAB>count`` for every pair, so ranking can rerun without the adjacency lists."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        counts = mutual.mutual_friend_counts(stager.adjacency(adjacency_path))
        reports.write_text(counts, temp_path, reports.PAIR_COUNTS)


def rank_stored_counts(
    spark: SparkSession, stage_path: str, output_path: str, *, k: int = 10
) -> None:
    """Write the top-pairs report from counts stored by an earlier run."""
    with publish_folder(spark, output_path) as temp_path:
        _write_top_pairs(reports.read_pair_counts(spark, stage_path), temp_path, k)


def write_top_pairs_report(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    stage_path: str,
    *,
    k: int = 10,
    options: TextOptions = TextOptions(),
) -> None:
    """Store all pair counts in ``stage_path``, then write the top ``k`` in rank order."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        with publish_folder(spark, stage_path) as stage_temp_path:
            counts = mutual.mutual_friend_counts(stager.adjacency(adjacency_path))
            reports.write_text(counts, stage_temp_path, reports.PAIR_COUNTS)
        _write_top_pairs(reports.read_pair_counts(spark, stage_path), temp_path, k)


def write_mutual_profiles_report(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    stage_path: str,
    profile_path: str,
    *,
    ordered: bool = False,
    options: TextOptions = TextOptions(),
) -> None:
    """Store the mutual-friend ids in ``stage_path``, then write ``a b<TAB>[name:state, ...]``."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        with publish_folder(spark, stage_path) as stage_temp_path:
            profiles = stager.profiles(profile_path)
            adjacency = stager.adjacency(adjacency_path)
            hubs = mutual.find_hubs(adjacency)
            mutual_friends = mutual.mutual_friends(adjacency, hubs)
            reports.write_text(mutual_friends, stage_temp_path, reports.MUTUAL_FRIENDS)
        _write_mutual_profiles(stage_path, profiles, temp_path, ordered, hubs)


def write_age_report(
    spark: SparkSession,
    adjacency_path: str,
    profile_path: str,
    output_path: str,
    *,
    k: int = 10,
    as_of_year: int | None = None,
    drop_unknown: bool = False,
    options: TextOptions = TextOptions(),
) -> None:
    """Write ``id<TAB>address,age`` for the ``k`` users with the highest minimum friend age."""
    with text_job(spark, output_path, options) as (stager, temp_path):
        adjacency = stager.adjacency(adjacency_path)
        profiles = stager.profiles(profile_path)
        ranking = ages.top_users_by_youngest_friend(
            adjacency, profiles, k, as_of_year, drop_unknown
        )
        reports.write_text(ranking, temp_path, reports.AGE_RANKING)


def write_all_reports(
    spark: SparkSession,
    adjacency_path: str,
    profile_path: str,
    output_path: str,
    *,
    k: int = 10,
    as_of_year: int | None = None,
    stop_after: int | None = None,
    options: TextOptions = TextOptions(),
) -> list[str]:
    """Write each missing or incomplete report to ``<output_path>/<report name>``.

    The run can be interrupted at any point, or limited to ``stop_after`` reports, and then
    resumed with the same arguments. Each input is parsed once, into ``<output_path>/stages``,
    and mutual friends are computed once and shared by three reports.
    Returns the names of the reports written by this call.
    """

    def load_staged_input(
        name: str, read_input: Callable[[InputStager], DataFrame]
    ) -> DataFrame:
        def write_stage(temp_path: str) -> None:
            stager = InputStager(spark, options, stage_path=temp_path)
            read_input(stager)
            stager.set_aside(temp_path)

        stage_path = ensure_complete(spark, f"{output_path}/stages/{name}", write_stage)
        return get_accepted_rows(spark.read.parquet(stage_path))

    def load_adjacency() -> DataFrame:
        return load_staged_input(
            "adjacency", lambda stager: stager.adjacency(adjacency_path)
        )

    def load_profiles() -> DataFrame:
        return load_staged_input(
            "profiles", lambda stager: stager.profiles(profile_path)
        )

    def write_mutual_friends(temp_path: str) -> None:
        reports.write_text(
            mutual.mutual_friends(load_adjacency()), temp_path, reports.MUTUAL_FRIENDS
        )

    def write_top_pairs(temp_path: str) -> None:
        mutual_friends = reports.read_mutual_friends(spark, mutual_friends_path)
        _write_top_pairs(
            mutual_friends.selectExpr("*", "size(mutual_friends) AS mutual_count"),
            temp_path,
            k,
        )

    def write_profiles(temp_path: str) -> None:
        _write_mutual_profiles(
            mutual_friends_path,
            load_profiles(),
            temp_path,
            False,
            mutual.find_hubs(load_adjacency()),
        )

    def write_ages(temp_path: str) -> None:
        ranking = ages.top_users_by_youngest_friend(
            load_adjacency(), load_profiles(), k, as_of_year
        )
        reports.write_text(ranking, temp_path, reports.AGE_RANKING)

    mutual_friends_path = f"{output_path}/{REPORT_NAMES[0]}"
    writers = dict(
        zip(
            REPORT_NAMES,
            (write_mutual_friends, write_top_pairs, write_profiles, write_ages),
        )
    )
    pending = [
        name
        for name in writers
        if not Folder(spark, f"{output_path}/{name}").is_complete()
    ]
    for name in pending[:stop_after]:
        ensure_complete(spark, f"{output_path}/{name}", writers[name])
    return pending[:stop_after]


def _write_top_pairs(counts: DataFrame, temp_path: str, k: int) -> None:
    reports.write_text(mutual.top_pairs(counts, k), temp_path, reports.TOP_PAIRS)


def _write_mutual_profiles(
    mutual_friends_path: str,
    profiles: DataFrame,
    temp_path: str,
    ordered: bool,
    hubs: Hubs,
) -> None:
    mutual_friends = reports.read_mutual_friends(
        profiles.sparkSession, mutual_friends_path
    )
    mutual_profiles = mutual.attach_profiles(mutual_friends, profiles, hubs)
    reports.write_text(mutual_profiles, temp_path, reports.MUTUAL_PROFILES, ordered)
