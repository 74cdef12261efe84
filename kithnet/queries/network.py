"""Queries on network structure, growth and demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.operators import demographics, lists, structure
from kithnet.queries import inputs
from kithnet.queries.inputs import AS_OF_YEAR
from kithnet.queries.sql_terms import AGES_CTE, ALL_USERS_CTE, FRIENDS_CTE, with_ctes


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient."""
    return structure.user_clustering(inputs.read_friend_graph(spark, data_dir))


USER_CLUSTERING_SQL = with_ctes(
    """
    SELECT c.user_id, count(*) AS friend_count, (sum(mutual_count) // 2)::BIGINT AS triangle_count,
           coalesce(sum(mutual_count) / nullif(count(*) * (count(*) - 1), 0), 0) AS clustering,
           count(*) FILTER (mutual_count = 0) AS lone_count,
           avg(s.friend_count) AS mean_friend_count
    FROM directed_counts c JOIN sizes s ON s.user_id = friend_id GROUP BY ALL
    """,
    FRIENDS_CTE,
)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide summary statistics as a single row."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return structure.network_summary(graph, profiles)


NETWORK_SUMMARY_SQL = with_ctes(
    """
    SELECT count(*) AS user_count, count(*) FILTER (friend_count = 0) AS friendless_count,
           (SELECT count(*) FROM friendships) AS friendship_count,
           avg(friend_count) AS mean_friend_count, max(friend_count) AS max_friend_count,
           (SELECT count(*) // 3 FROM mutuals) AS triangle_count,
           (SELECT count(*) FROM mutuals) / nullif(sum(friend_count * (friend_count - 1) / 2), 0)
               AS transitivity
    FROM everyone
    """,
    FRIENDS_CTE,
    ALL_USERS_CTE,
)


def friend_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution: the number of users per friend count."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return structure.friend_count_distribution(graph, profiles)


FRIEND_COUNT_DISTRIBUTION_SQL = with_ctes(
    """
    SELECT friend_count, count(*) AS user_count, share_at_least
    FROM (SELECT *, cume_dist() OVER (ORDER BY friend_count DESC) AS share_at_least FROM everyone)
    GROUP BY ALL
    """,
    FRIENDS_CTE,
    ALL_USERS_CTE,
)


def mutual_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of mutual friend counts across friendships."""
    return structure.mutual_count_distribution(
        inputs.read_friend_graph(spark, data_dir)
    )


MUTUAL_COUNT_DISTRIBUTION_SQL = with_ctes(
    """
    SELECT mutual_count, count(*) AS pair_count, share_at_most
    FROM (SELECT *, cume_dist() OVER (ORDER BY mutual_count) AS share_at_most FROM counts)
    GROUP BY ALL
    """,
    FRIENDS_CTE,
)


def list_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's out-degree, in-degree and reciprocity rate."""
    return lists.list_reciprocity(inputs.read_friend_links(spark, data_dir))


LIST_RECIPROCITY_SQL = with_ctes(
    """
    SELECT user_id, coalesce(lists, 0) AS lists_count, coalesce(listed, 0) AS listed_by_count,
           coalesce(sizes.friend_count, 0) AS friend_count,
           coalesce(sizes.friend_count, 0) / lists AS answered_share
    FROM (SELECT user_id, count(*) AS lists FROM others GROUP BY ALL)
    FULL JOIN (SELECT friend_id AS user_id, count(*) AS listed FROM others GROUP BY ALL)
        USING (user_id)
    LEFT JOIN sizes USING (user_id)
    """,
    FRIENDS_CTE,
    "others AS (SELECT * FROM entries WHERE user_id <> friend_id)",
)


def monthly_network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new friendships and newly connected users by month."""
    return structure.monthly_growth(
        inputs.read_friend_graph(spark, data_dir, dated=True)
    )


MONTHLY_NETWORK_GROWTH_SQL = with_ctes(
    """
    SELECT *, sum(new_friendships) OVER (ORDER BY month_start)::BIGINT AS total_friendships,
           sum(new_users) OVER (ORDER BY month_start)::BIGINT AS total_users
    FROM (
        SELECT date_trunc('month', since)::DATE AS month_start,
               count(*) FILTER (NOT is_user) AS new_friendships,
               count(*) FILTER (is_user) AS new_users
        FROM (
            SELECT since, false AS is_user FROM friendships
            UNION ALL SELECT min(since), true FROM friends GROUP BY user_id
        ) WHERE since IS NOT NULL GROUP BY ALL
    )
    """,
    FRIENDS_CTE,
)


def monthly_introductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new friendships with a prior mutual friend (triadic closures) by month."""
    return structure.monthly_introductions(
        inputs.read_friend_graph(spark, data_dir, dated=True)
    )


MONTHLY_INTRODUCTIONS_SQL = with_ctes(
    """
    SELECT date_trunc('month', since)::DATE AS month_start, count(*) AS new_friendships,
           count(*) FILTER (earlier > 0) AS introduced_count, avg(earlier) AS mean_prior_count
    FROM (
        SELECT user_a, user_b, p.since,
               count(*) FILTER (a.since < p.since AND b.since < p.since) AS earlier
        FROM friendships p LEFT JOIN mutuals USING (user_a, user_b)
        LEFT JOIN friends a ON a.user_id = user_a AND a.friend_id = mutual_id
        LEFT JOIN friends b ON b.user_id = user_b AND b.friend_id = mutual_id
        WHERE p.since IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
    """,
    FRIENDS_CTE,
)


def state_friendship_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate friendships for each pair of states."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return demographics.state_friendship_matrix(graph, profiles)


STATE_FRIENDSHIP_MATRIX_SQL = with_ctes(
    """
    SELECT a.state, b.state AS friend_state, count(*) AS link_count,
           count(*) FILTER (mutual_count = 0) AS bridge_count,
           avg(mutual_count) AS mean_mutual_count,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS share_of_state
    FROM directed_counts c
    LEFT JOIN user_profiles a ON a.user_id = c.user_id
    LEFT JOIN user_profiles b ON b.user_id = friend_id
    GROUP BY a.state, b.state
    """,
    FRIENDS_CTE,
)


def approx_mutual_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 of mutual friends per friendship for each state."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return demographics.mutual_count_quantiles(graph, profiles)


APPROX_MUTUAL_COUNT_QUANTILES_SQL = with_ctes(
    """
    SELECT state, count(*) AS value_count, quantile_disc(mutual_count, 0.5) AS p50,
           quantile_disc(mutual_count, 0.9) AS p90, quantile_disc(mutual_count, 0.99) AS p99
    FROM directed_counts LEFT JOIN user_profiles USING (user_id) GROUP BY ALL
    """,
    FRIENDS_CTE,
)


def approx_state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users listed by each state's residents."""
    return demographics.state_reach(
        inputs.read_friend_links(spark, data_dir), inputs.profiles(spark, data_dir)
    )


def age_band_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age band mixing matrix, with lift relative to random mixing."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return demographics.age_band_mixing(graph, profiles, AS_OF_YEAR)


AGE_BAND_MIXING_SQL = with_ctes(
    """
    SELECT mixed.*, link_count * (SELECT sum(link_count) FROM mixed) / (a.total * b.total) AS lift
    FROM mixed JOIN totals a USING (age_band) JOIN totals b ON b.age_band = friend_band
    """,
    FRIENDS_CTE,
    AGES_CTE,
    """mixed AS (
        SELECT a.band AS age_band, b.band AS friend_band, count(*) AS link_count
        FROM friends JOIN ages a USING (user_id) JOIN ages b ON b.user_id = friend_id
        WHERE a.band IS NOT NULL AND b.band IS NOT NULL GROUP BY ALL
    )""",
    "totals AS (SELECT age_band, sum(link_count) AS total FROM mixed GROUP BY ALL)",
)


def friend_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure homophily between friends by age, state and friend count."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return demographics.friend_homophily(graph, profiles, AS_OF_YEAR)


FRIEND_LIKENESS_SQL = with_ctes(
    """
    SELECT nullif(corr(a.age, b.age), 'nan') AS age_correlation,
           avg(abs(a.age - b.age)) AS mean_age_gap,
           avg((a.state = b.state)::INT) AS same_state_share,
           nullif(corr(a.friend_count, b.friend_count), 'nan') AS friend_count_correlation
    FROM friends JOIN people a USING (user_id) JOIN people b ON b.user_id = friend_id
    """,
    FRIENDS_CTE,
    AGES_CTE,
    "people AS (SELECT * FROM sizes LEFT JOIN ages USING (user_id))",
)


def household_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents, internal friendships and external friends for each shared address."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return demographics.household_friendships(graph, profiles)


HOUSEHOLD_FRIENDSHIPS_SQL = with_ctes(
    """
    SELECT a.state, a.address, count(DISTINCT a.user_id) AS resident_count,
           count(b.user_id) // 2 AS inside_friendships,
           count(DISTINCT friend_id) FILTER (b.user_id IS NULL) AS outside_friends
    FROM user_profiles a LEFT JOIN friends f ON f.user_id = a.user_id
    LEFT JOIN user_profiles b
        ON b.user_id = friend_id AND b.state = a.state AND b.address = a.address
    WHERE a.state <> '' AND a.address <> '' GROUP BY ALL HAVING resident_count >= 2
    """,
    FRIENDS_CTE,
)
