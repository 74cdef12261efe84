"""Batch queries for user-pair lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.functions.lists import format_list
from kithnet.operators import requests
from kithnet.queries import inputs
from kithnet.queries.sql_terms import (
    CHANGES_CTE,
    REQUESTS_CTE,
    TWO_HOP_CTE,
    format_list_sql,
    with_ctes,
)


def requested_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of the two users in each request."""
    graph = inputs.read_friend_graph(spark, data_dir)
    requests_df = inputs.read_pair_requests(spark, data_dir)
    mutual_df = requests.requested_mutual_friends(graph, requests_df)
    return mutual_df.withColumn("mutual_friends", format_list("mutual_friends"))


REQUESTED_MUTUAL_FRIENDS_SQL = with_ctes(
    f"""
    SELECT request_id, user_id, other_id, are_friends, mutual_count,
           {format_list_sql("mutual_id", "mutual_id")} AS mutual_friends
    FROM requests JOIN asked_counts USING (user_a, user_b)
    LEFT JOIN asked_mutuals USING (user_a, user_b) GROUP BY ALL
    UNION ALL
    SELECT DISTINCT request_id, user_id, other_id, NULL, NULL, NULL
    FROM pair_requests ANTI JOIN requests USING (request_id)
    """,
    REQUESTS_CTE,
)


def requested_mutual_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and states of the mutual friends for each request."""
    graph = inputs.read_friend_graph(spark, data_dir)
    requests_df = inputs.read_pair_requests(spark, data_dir)
    return requests.requested_mutual_profiles(
        graph, inputs.profiles(spark, data_dir), requests_df
    )


REQUESTED_MUTUAL_PROFILES_SQL = with_ctes(
    """
    SELECT request_id, mutual_id, name, state
    FROM requests JOIN asked_mutuals USING (user_a, user_b)
    JOIN user_profiles p ON p.user_id = mutual_id
    """,
    REQUESTS_CTE,
)


def requested_connection_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each requested pair is a first-, second- or third-degree connection."""
    graph = inputs.read_friend_graph(spark, data_dir)
    requests_df = inputs.read_pair_requests(spark, data_dir)
    return requests.connection_degrees(graph, requests_df)


REQUESTED_CONNECTION_DEGREE_SQL = with_ctes(
    """
    SELECT user_a, user_b,
           CASE WHEN are_friends THEN 1 WHEN mutual_count > 0 THEN 2 WHEN routes > 0 THEN 3 END
               AS degree,
           CASE degree WHEN 1 THEN 1 WHEN 2 THEN mutual_count WHEN 3 THEN routes ELSE 0 END
               AS route_count
    FROM asked_counts LEFT JOIN (
        SELECT user_a, user_b, sum(t.mutual_count)::BIGINT AS routes
        FROM asked JOIN friends f ON f.user_id = user_b
        JOIN two_steps t ON t.user_id = friend_id AND other_id = user_a GROUP BY ALL
    ) USING (user_a, user_b)
    """,
    REQUESTS_CTE,
    TWO_HOP_CTE,
)


def request_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which lookups convert to friend adds within 24 hours."""
    graph = inputs.read_friend_graph(spark, data_dir)
    requests_df = inputs.read_pair_requests(spark, data_dir)
    return requests.request_conversion(
        graph, requests_df, inputs.friend_changes(spark, data_dir)
    )


REQUEST_CONVERSION_SQL = with_ctes(
    """
    SELECT mutual_count, count(*) AS request_count, count(*) FILTER (converted) AS converted_count,
           converted_count / request_count AS conversion_rate
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM changes c
            WHERE change_kind = 'add' AND c.user_id = r.user_id AND friend_id = other_id
              AND changed_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
        ) AS converted FROM requests r
    ) JOIN asked_counts USING (user_a, user_b) WHERE NOT are_friends GROUP BY mutual_count
    """,
    REQUESTS_CTE,
    CHANGES_CTE,
)
