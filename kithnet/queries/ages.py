"""Queries on user ages and the ages of their listed friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.operators import ages
from kithnet.queries import inputs
from kithnet.queries.inputs import AS_OF_YEAR
from kithnet.queries.sql_terms import AGES_CTE, YOUNGEST_FRIEND_CTE, with_ctes


def user_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's birth year, age and address."""
    return ages.user_ages(inputs.profiles(spark, data_dir), AS_OF_YEAR)


USER_AGES_SQL = with_ctes(
    f"SELECT user_id, {AS_OF_YEAR} - age AS birth_year, age, address FROM ages",
    AGES_CTE,
)


def youngest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's youngest listed friend and that friend's age."""
    links = inputs.read_friend_links(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return ages.youngest_friends(links, profiles, AS_OF_YEAR)


YOUNGEST_FRIENDS_SQL = with_ctes(
    """
    SELECT user_id, address, youngest_id, min_friend_age
    FROM youngest LEFT JOIN user_profiles USING (user_id)
    """,
    YOUNGEST_FRIEND_CTE,
)


def oldest_youngest_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by minimum known friend age, each with their youngest friend."""
    links = inputs.read_friend_links(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return ages.oldest_youngest_friend_pairs(links, profiles, as_of_year=AS_OF_YEAR)


OLDEST_YOUNGEST_FRIEND_PAIRS_SQL = with_ctes(
    """
    SELECT row_number() OVER (ORDER BY min_friend_age DESC, y.user_id)::INT AS place, y.user_id,
           own.name, own.address, youngest_id, friend.name AS youngest_name, min_friend_age
    FROM youngest y
    LEFT JOIN user_profiles own ON own.user_id = y.user_id
    JOIN user_profiles friend ON friend.user_id = youngest_id
    QUALIFY place <= 10
    """,
    YOUNGEST_FRIEND_CTE,
)


def oldest_youngest_friend_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest minimum friend age in each state."""
    links = inputs.read_friend_links(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return ages.oldest_youngest_friend_per_state(links, profiles, as_of_year=AS_OF_YEAR)


OLDEST_YOUNGEST_FRIEND_PER_STATE_SQL = with_ctes(
    """
    SELECT state,
           row_number() OVER (
               PARTITION BY state ORDER BY min_friend_age DESC, user_id)::INT AS place,
           user_id, address, min_friend_age
    FROM youngest JOIN user_profiles USING (user_id)
    WHERE min_friend_age IS NOT NULL AND state IS NOT NULL QUALIFY place <= 10
    """,
    YOUNGEST_FRIEND_CTE,
)


def friend_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the ages of each user's listed friends."""
    links = inputs.read_friend_links(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return ages.friend_age_stats(links, profiles, AS_OF_YEAR)


FRIEND_AGE_STATS_SQL = with_ctes(
    """
    SELECT user_id, own.age AS own_age, count(*) AS listed_count, count(l.age) AS known_count,
           min(l.age) AS min_age, max(l.age) AS max_age, avg(l.age) AS mean_age,
           median(l.age) AS median_age
    FROM listed_ages l LEFT JOIN ages own USING (user_id) GROUP BY ALL
    """,
    YOUNGEST_FRIEND_CTE,
)


def youngest_friend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minimum friend age by state and age band, with subtotals and a grand total."""
    links = inputs.read_friend_links(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return ages.youngest_friend_rollup(links, profiles, AS_OF_YEAR)


YOUNGEST_FRIEND_ROLLUP_SQL = with_ctes(
    """
    SELECT CASE grouping(state, band) WHEN 0 THEN 'state_band' WHEN 1 THEN 'state' ELSE 'all' END
               AS grain,
           state, band AS age_band, count(*) AS user_count, count(min_friend_age) AS known_count,
           avg(min_friend_age) AS mean_min_age, max(min_friend_age) AS max_min_age
    FROM ages LEFT JOIN youngest USING (user_id) GROUP BY ROLLUP (state, band) HAVING count(*) > 0
    """,
    YOUNGEST_FRIEND_CTE,
)
