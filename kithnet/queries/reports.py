"""The four text export reports, as end-to-end file jobs and as DataFrame queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kithnet.functions.lists import format_list, format_profile_list
from kithnet.jobs import reports as jobs
from kithnet.operators import ages, mutual
from kithnet.plans.staging import scratch_path
from kithnet.queries import inputs
from kithnet.queries.inputs import AS_OF_YEAR, RESTORED_TEXT_OPTIONS
from kithnet.queries.sql_terms import (
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
    age_sql,
    format_list_sql,
    with_ctes,
)
from kithnet.sources import reports


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each pair of friends in the export."""
    mutual_df = mutual.mutual_friends(inputs.read_exported_adjacency(spark, data_dir))
    return mutual_df.withColumn("mutual_friends", format_list("mutual_friends"))


def mutual_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`mutual_friends` as a text file job and read the report back."""
    adjacency_path = inputs.restore_adjacency_files(spark, data_dir)
    output_path = scratch_path(spark, "report")
    jobs.write_mutual_friends_report(
        spark, adjacency_path, output_path, options=RESTORED_TEXT_OPTIONS
    )
    return reports.read_pair_report(spark, output_path, "mutual_friends")


MUTUAL_FRIENDS_SQL = MUTUAL_FRIENDS_REPORT_SQL = with_ctes(
    f"""
    SELECT user_a, user_b, {format_list_sql("mutual_id", "mutual_id")} AS mutual_friends
    FROM exported_pairs LEFT JOIN exported_mutuals USING (user_a, user_b) GROUP BY ALL
    """,
    EXPORTED_LISTS_CTE,
)


def top_mutual_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend pairs in the export by mutual friend count."""
    return mutual.top_mutual_friend_pairs(
        inputs.read_exported_adjacency(spark, data_dir)
    )


def top_mutual_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`top_mutual_friend_pairs` as a text file job with staged counts and read the report back."""
    adjacency_path = inputs.restore_adjacency_files(spark, data_dir)
    output_path = scratch_path(spark, "report")
    stage_path = scratch_path(spark, "stage")
    jobs.write_top_pairs_report(
        spark, adjacency_path, output_path, stage_path, options=RESTORED_TEXT_OPTIONS
    )
    return reports.read_top_pairs(spark, output_path)


TOP_MUTUAL_FRIEND_PAIRS_SQL = TOP_MUTUAL_PAIRS_REPORT_SQL = with_ctes(
    """
    SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b)::INT AS place, *
    FROM exported_counts QUALIFY place <= 10
    """,
    EXPORTED_LISTS_CTE,
)


def mutual_friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and states of the mutual friends of each friend pair in the export."""
    mutual_profiles_df = mutual.mutual_friend_profiles(
        inputs.read_exported_adjacency(spark, data_dir),
        inputs.read_exported_profiles(spark, data_dir),
    )
    return mutual_profiles_df.withColumn(
        "mutual_profiles", format_profile_list("mutual_profiles")
    )


def mutual_profiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`mutual_friend_profiles` as a text file job with staged lists and read the report back."""
    adjacency_path = inputs.restore_adjacency_files(spark, data_dir)
    profiles_path = inputs.restore_profile_files(spark, data_dir)
    output_path = scratch_path(spark, "report")
    stage_path = scratch_path(spark, "stage")
    jobs.write_mutual_profiles_report(
        spark,
        adjacency_path,
        output_path,
        stage_path,
        profiles_path,
        options=RESTORED_TEXT_OPTIONS,
    )
    return reports.read_pair_report(spark, output_path, "mutual_profiles")


MUTUAL_FRIEND_PROFILES_SQL = MUTUAL_PROFILES_REPORT_SQL = with_ctes(
    f"""
    SELECT user_a, user_b, {format_list_sql("concat(name, ':', state)", "mutual_id")} AS mutual_profiles
    FROM exported_mutuals JOIN exported_profiles ON user_id = mutual_id GROUP BY ALL
    """,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
)


def min_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each user's youngest friend in the export."""
    adjacency_df = inputs.read_exported_adjacency(spark, data_dir)
    return ages.min_friend_age(
        adjacency_df, inputs.read_exported_profiles(spark, data_dir), AS_OF_YEAR
    )


MIN_FRIEND_AGE_SQL = with_ctes(
    f"""
    SELECT e.user_id, min({age_sql("birth_date")}) AS min_friend_age
    FROM exported e LEFT JOIN exported_profiles p ON p.user_id = friend_id GROUP BY ALL
    """,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
)


def top_users_by_youngest_friend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users in the export with the highest minimum friend age, and their addresses."""
    adjacency_df = inputs.read_exported_adjacency(spark, data_dir)
    profiles_df = inputs.read_exported_profiles(spark, data_dir)
    return ages.top_users_by_youngest_friend(
        adjacency_df, profiles_df, as_of_year=AS_OF_YEAR
    )


def oldest_youngest_friend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`top_users_by_youngest_friend` as a text file job and read the report back."""
    adjacency_path = inputs.restore_adjacency_files(spark, data_dir)
    profiles_path = inputs.restore_profile_files(spark, data_dir)
    output_path = scratch_path(spark, "report")
    jobs.write_age_report(
        spark,
        adjacency_path,
        profiles_path,
        output_path,
        as_of_year=AS_OF_YEAR,
        options=RESTORED_TEXT_OPTIONS,
    )
    return reports.read_age_ranking(spark, output_path)


TOP_USERS_BY_YOUNGEST_FRIEND_SQL = OLDEST_YOUNGEST_FRIEND_REPORT_SQL = with_ctes(
    f"""
    SELECT row_number() OVER (ORDER BY min_friend_age DESC NULLS FIRST, user_id)::INT AS place,
           user_id, address, min_friend_age
    FROM (
        SELECT e.user_id, min({age_sql("birth_date")}) AS min_friend_age
        FROM exported e LEFT JOIN exported_profiles p ON p.user_id = friend_id GROUP BY ALL
    ) LEFT JOIN exported_profiles USING (user_id) QUALIFY place <= 10
    """,
    EXPORTED_LISTS_CTE,
    EXPORTED_PROFILES_CTE,
)


def pair_counts_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each pair's mutual friend count as text and reload the counts from that output alone."""
    adjacency_path = inputs.restore_adjacency_files(spark, data_dir)
    output_path = scratch_path(spark, "counts")
    jobs.write_pair_counts(
        spark, adjacency_path, output_path, options=RESTORED_TEXT_OPTIONS
    )
    return reports.read_pair_counts(spark, output_path)


PAIR_COUNTS_RELOAD_SQL = with_ctes("SELECT * FROM exported_counts", EXPORTED_LISTS_CTE)


def mutual_lists_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mutual friend lists as text and reload them as one row per mutual friend."""
    adjacency_path = inputs.restore_adjacency_files(spark, data_dir)
    output_path = scratch_path(spark, "lists")
    jobs.write_mutual_friends_report(
        spark, adjacency_path, output_path, options=RESTORED_TEXT_OPTIONS
    )
    return mutual.mutual_friend_rows(reports.read_mutual_friends(spark, output_path))


MUTUAL_LISTS_RELOAD_SQL = with_ctes(
    "SELECT * FROM exported_mutuals", EXPORTED_LISTS_CTE
)


def all_reports_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after two reports, restart it, and return the lines of all four reports."""
    adjacency_path = inputs.restore_adjacency_files(spark, data_dir)
    profiles_path = inputs.restore_profile_files(spark, data_dir)
    output_path = scratch_path(spark, "reports")
    for stop_after in (2, None):
        jobs.write_all_reports(
            spark,
            adjacency_path,
            profiles_path,
            output_path,
            as_of_year=AS_OF_YEAR,
            stop_after=stop_after,
            options=RESTORED_TEXT_OPTIONS,
        )
    report_dfs = (
        reports.read_report_lines(spark, f"{output_path}/{name}").selectExpr(
            f"'{name}' AS report", "line_text"
        )
        for name in jobs.REPORT_NAMES
    )
    return reduce(DataFrame.union, report_dfs)


ALL_REPORTS_RESTART_SQL = f"""
    SELECT 'mutual_friends_report' AS report,
           concat(user_a, ' ', user_b, chr(9), mutual_friends) AS line_text
    FROM ({MUTUAL_FRIENDS_REPORT_SQL})
    UNION ALL
    SELECT 'top_mutual_pairs_report', concat(user_a, ' ', user_b, chr(9), mutual_count)
    FROM ({TOP_MUTUAL_PAIRS_REPORT_SQL})
    UNION ALL
    SELECT 'mutual_profiles_report', concat(user_a, ' ', user_b, chr(9), mutual_profiles)
    FROM ({MUTUAL_PROFILES_REPORT_SQL})
    UNION ALL
    SELECT 'oldest_youngest_friend_report',
           concat(user_id, chr(9), address, ',', coalesce(min_friend_age, {reports.UNKNOWN_AGE}))
    FROM ({OLDEST_YOUNGEST_FRIEND_REPORT_SQL})
"""
