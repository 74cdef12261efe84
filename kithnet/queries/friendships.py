"""Queries on friendships and mutual friends in the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.operators import friendships, graph, similarity, triangles, two_hop
from kithnet.operators.changes import changed_entries
from kithnet.queries import inputs
from kithnet.queries.sql_terms import (
    FRIENDS_CTE,
    MERGED_ENTRIES_CTE,
    TWO_HOP_CTE,
    with_ctes,
)


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per linked user pair, with its edge direction and friendship start time."""
    return graph.friend_pairs(inputs.read_friend_links(spark, data_dir))


FRIEND_PAIRS_SQL = with_ctes(
    """
    SELECT user_a, user_b, 'both' AS listed_by, since AS friends_since FROM friendships
    UNION ALL
    SELECT least(user_id, friend_id), greatest(user_id, friend_id),
           if(user_id < friend_id, 'a', 'b'), NULL
    FROM entries ANTI JOIN friends USING (user_id, friend_id) WHERE user_id <> friend_id
    """,
    FRIENDS_CTE,
)


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of each friendship."""
    return triangles.mutual_counts(inputs.read_friend_graph(spark, data_dir))


MUTUAL_FRIEND_COUNTS_SQL = with_ctes("SELECT * FROM counts", FRIENDS_CTE)


def top_pairs_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friendships by mutual friend count, including ties, with both names."""
    profiles = inputs.profiles(spark, data_dir)
    return friendships.top_pairs_with_ties(
        inputs.read_friend_graph(spark, data_dir), profiles
    )


TOP_PAIRS_WITH_TIES_SQL = with_ctes(
    """
    SELECT rank() OVER (ORDER BY mutual_count DESC)::INT AS place, user_a, user_b,
           a.name AS name_a, b.name AS name_b, mutual_count
    FROM counts
    LEFT JOIN user_profiles a ON a.user_id = user_a
    LEFT JOIN user_profiles b ON b.user_id = user_b
    QUALIFY place <= 10
    """,
    FRIENDS_CTE,
)


def top_pairs_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friendships within each state by mutual friend count."""
    profiles = inputs.profiles(spark, data_dir)
    return friendships.top_pairs_per_state(
        inputs.read_friend_graph(spark, data_dir), profiles
    )


TOP_PAIRS_PER_STATE_SQL = with_ctes(
    """
    SELECT a.state,
           row_number() OVER (
               PARTITION BY a.state ORDER BY mutual_count DESC, user_a, user_b)::INT AS place,
           user_a, user_b, mutual_count
    FROM counts
    JOIN user_profiles a ON a.user_id = user_a
    JOIN user_profiles b ON b.user_id = user_b AND b.state = a.state
    QUALIFY place <= 10
    """,
    FRIENDS_CTE,
)


def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by mutual friend count."""
    profiles = inputs.profiles(spark, data_dir)
    return friendships.closest_friends(
        inputs.read_friend_graph(spark, data_dir), profiles
    )


CLOSEST_FRIENDS_SQL = with_ctes(
    """
    SELECT c.user_id,
           row_number() OVER (
               PARTITION BY c.user_id ORDER BY mutual_count DESC, friend_id)::INT AS place,
           friend_id, mutual_count, name AS friend_name, state AS friend_state
    FROM directed_counts c LEFT JOIN user_profiles p ON p.user_id = friend_id
    QUALIFY place <= 3
    """,
    FRIENDS_CTE,
)


def friendship_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighborhood overlap and Adamic-Adar score of each friendship."""
    return friendships.friendship_strength(inputs.read_friend_graph(spark, data_dir))


FRIENDSHIP_STRENGTH_SQL = with_ctes(
    """
    SELECT user_a, user_b, mutual_count,
           coalesce(mutual_count / nullif(a.friend_count + b.friend_count - 2 - mutual_count, 0), 0)
               AS overlap,
           coalesce(score, 0) AS weighted_score
    FROM counts
    LEFT JOIN (
        SELECT user_a, user_b, sum(1 / ln(friend_count)) AS score
        FROM mutuals JOIN sizes ON user_id = mutual_id GROUP BY ALL
    ) USING (user_a, user_b)
    JOIN sizes a ON a.user_id = user_a
    JOIN sizes b ON b.user_id = user_b
    """,
    FRIENDS_CTE,
)


def mutual_friend_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common state among each friendship's mutual friends."""
    profiles = inputs.profiles(spark, data_dir)
    return friendships.mutual_friend_states(
        inputs.read_friend_graph(spark, data_dir), profiles
    )


MUTUAL_FRIEND_STATES_SQL = with_ctes(
    """
    SELECT user_a, user_b, sum(n)::BIGINT AS located_count, count(*) AS state_count,
           first(state ORDER BY n DESC, state) AS top_state, max(n) AS top_count
    FROM (
        SELECT user_a, user_b, state, count(*) AS n
        FROM mutuals JOIN user_profiles ON user_id = mutual_id WHERE state IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
    """,
    FRIENDS_CTE,
)


def mutual_friend_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge density among each friendship's mutual friends."""
    return triangles.mutual_friend_cohesion(inputs.read_friend_graph(spark, data_dir))


MUTUAL_FRIEND_COHESION_SQL = with_ctes(
    """
    SELECT user_a, user_b, mutual_count, coalesce(linked, 0) AS linked_pairs,
           linked_pairs / (mutual_count * (mutual_count - 1) / 2) AS cohesion
    FROM counts LEFT JOIN (
        SELECT user_a, user_b, count(*) AS linked
        FROM mutuals x JOIN mutuals y USING (user_a, user_b)
        SEMI JOIN friends f ON f.user_id = x.mutual_id AND f.friend_id = y.mutual_id
        WHERE x.mutual_id < y.mutual_id GROUP BY ALL
    ) USING (user_a, user_b) WHERE mutual_count >= 2
    """,
    FRIENDS_CTE,
)


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each triangle in the friend graph with its closure time."""
    return triangles.dated_triangles(
        inputs.read_friend_graph(spark, data_dir, dated=True)
    )


FRIEND_TRIANGLES_SQL = with_ctes(
    """
    SELECT x.user_a, x.user_b, y.user_b AS user_c,
           CASE WHEN list_count([x.since, y.since, z.since]) = 3
                THEN greatest(x.since, y.since, z.since) END AS closed_at
    FROM friendships x
    JOIN friendships y ON y.user_a = x.user_b
    JOIN friendships z ON z.user_a = x.user_a AND z.user_b = y.user_b
    """,
    FRIENDS_CTE,
)


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten friend suggestions by mutual friend count."""
    return two_hop.friend_suggestions(inputs.read_friend_graph(spark, data_dir))


FRIEND_SUGGESTIONS_SQL = with_ctes(
    """
    SELECT t.user_id,
           row_number() OVER (
               PARTITION BY t.user_id ORDER BY mutual_count DESC, other_id)::INT AS place,
           other_id AS candidate_id, mutual_count
    FROM two_steps t ANTI JOIN friends f ON f.user_id = t.user_id AND friend_id = other_id
    WHERE mutual_count >= 2 QUALIFY place <= 10
    """,
    FRIENDS_CTE,
    TWO_HOP_CTE,
)


def suggestion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute suggestion precision and recall against new friendships from the change log."""
    updated_links = changed_entries(
        inputs.read_friend_links(spark, data_dir),
        inputs.friend_changes(spark, data_dir),
    )
    return two_hop.suggestion_backtest(
        inputs.read_friend_graph(spark, data_dir),
        graph.FriendGraph.from_links(updated_links),
    )


SUGGESTION_BACKTEST_SQL = with_ctes(
    """
    SELECT cutoff::INT AS cutoff, count(place) AS suggested_count, count(friend_id) AS hit_count,
           hit_count / nullif(suggested_count, 0) AS "precision",
           hit_count / nullif((SELECT count(*) FROM begun), 0) AS recall
    FROM range(1, 11) cutoffs(cutoff) LEFT JOIN suggested s ON place <= cutoff
    LEFT JOIN begun b ON b.user_id = s.user_id AND friend_id = candidate_id GROUP BY cutoff
    """,
    FRIENDS_CTE,
    MERGED_ENTRIES_CTE,
    "begun AS (FROM new_friends ANTI JOIN friends USING (user_id, friend_id))",
    f"suggested AS ({FRIEND_SUGGESTIONS_SQL})",
)


def friends_of_friends_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of second-degree connections for each user."""
    return two_hop.friends_of_friends_count(inputs.read_friend_graph(spark, data_dir))


FRIENDS_OF_FRIENDS_COUNT_SQL = with_ctes(
    """
    SELECT user_id, friend_count, count(other_id) AS second_degree_count
    FROM sizes LEFT JOIN (
        SELECT user_id, other_id FROM two_steps EXCEPT SELECT user_id, friend_id FROM friends
    ) USING (user_id) GROUP BY ALL
    """,
    FRIENDS_CTE,
    TWO_HOP_CTE,
)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts by name, birth date and mutual friends."""
    profiles = inputs.profiles(spark, data_dir)
    return similarity.duplicate_accounts(
        inputs.read_friend_graph(spark, data_dir), profiles
    )


DUPLICATE_ACCOUNTS_SQL = with_ctes(
    """
    SELECT a.user_id AS user_a, b.user_id AS user_b, mutual_count
    FROM two_steps t
    JOIN user_profiles a ON a.user_id = t.user_id
    JOIN user_profiles b ON b.user_id = other_id
    WHERE a.user_id < b.user_id AND mutual_count >= 2
      AND lower(trim(a.name, ' ')) = lower(trim(b.name, ' ')) AND trim(a.name, ' ') <> ''
      AND a.birth_date = b.birth_date AND a.birth_date <> ''
    """,
    FRIENDS_CTE,
    TWO_HOP_CTE,
)


def approx_similar_friend_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with Jaccard-similar friend sets. The search happens to have full recall."""
    return similarity.similar_friend_sets(inputs.read_friend_graph(spark, data_dir))


APPROX_SIMILAR_FRIEND_SETS_SQL = with_ctes(
    """
    SELECT a.user_id AS user_a, b.user_id AS user_b, mutual_count,
           mutual_count / (a.friend_count + b.friend_count - mutual_count) AS similarity
    FROM two_steps t JOIN sizes a ON a.user_id = t.user_id JOIN sizes b ON b.user_id = other_id
    WHERE a.user_id < b.user_id AND mutual_count >= 3 AND similarity >= 0.5
    """,
    FRIENDS_CTE,
    TWO_HOP_CTE,
)
