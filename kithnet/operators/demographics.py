"""Friendship statistics by state, age and household. Strings are compared without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.dates import age, age_band
from kithnet.operators.graph import FriendGraph, both_directions, join_entries
from kithnet.operators.triangles import mutual_counts

# 2 ** 14 sketch registers give a standard error of 0.8%.
_STATE_SKETCH_BITS = 14


def state_friendship_matrix(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Count friendships per pair of states, in both directions; unknown states are null.

    ``bridge_count`` is the number of friendships without a mutual friend.
    """
    return (
        _links_with_states(graph, profiles)
        .groupBy("state", "friend_state")
        .agg(
            F.expr("count(*) AS link_count"),
            F.expr("count_if(mutual_count = 0) AS bridge_count"),
            F.expr("avg(mutual_count) AS mean_mutual_count"),
        )
        .selectExpr(
            "*",
            "link_count / sum(link_count) OVER (PARTITION BY state) AS share_of_state",
        )
    )


def mutual_count_quantiles(
    graph: FriendGraph, profiles: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return percentiles of mutual friends per friendship as ``(state, value_count, p50, ...)``.

    The counts have low cardinality, so a histogram is smaller than a quantile sketch and gives
    exact results.
    """
    histogram = (
        _links_with_states(graph, profiles)
        .groupBy("state", "mutual_count")
        .agg(F.expr("count(*) AS times"))
        .selectExpr(
            "*",
            "sum(times) OVER (PARTITION BY state ORDER BY mutual_count) AS at_most",
            "sum(times) OVER (PARTITION BY state) AS value_count",
        )
    )
    return histogram.groupBy("state", "value_count").agg(
        *(
            F.expr(
                f"min(if(100 * at_most >= {p} * value_count, mutual_count, NULL)) AS p{p}"
            )
            for p in percentiles
        )
    )


def state_reach(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate the number of distinct friend ids listed by each state's residents.

    Returns ``(state, resident_count, reach_estimate)``.
    """
    residents = profiles.filter("state IS NOT NULL").select("user_id", "state")
    resident_entries = join_entries(
        links, residents, "user_id", "inner", distinct=False
    )
    sketch_sql = f"hll_sketch_agg(friend_id, {_STATE_SKETCH_BITS})"
    return (
        resident_entries.unionByName(residents, allowMissingColumns=True)
        .groupBy("state")
        .agg(
            F.expr("count_if(friend_id IS NULL) AS resident_count"),
            F.expr(f"hll_sketch_estimate({sketch_sql}) AS reach_estimate"),
        )
    )


def age_band_mixing(
    graph: FriendGraph, profiles: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Count friendships between ten-year age bands; ``lift`` > 1 is more than expected by chance."""
    ages = profiles.withColumn("age", age("birth_date", as_of_year))
    bands = ages.select("user_id", age_band("age").alias("band"))
    return (
        both_directions(graph.attach_to_ends(graph.friendships, bands, "inner"), "band")
        .filter("band IS NOT NULL AND friend_band IS NOT NULL")
        .groupBy(F.expr("band AS age_band"), "friend_band")
        .agg(F.expr("count(*) AS link_count"))
        .selectExpr(
            "*",
            "link_count / sum(link_count) OVER (PARTITION BY age_band) * sum(link_count) OVER ()"
            " / sum(link_count) OVER (PARTITION BY friend_band) AS lift",
        )
    )


def friend_homophily(
    graph: FriendGraph, profiles: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return a single row measuring how similar friends are in age, state and friend count."""
    graph = graph.saved()
    attributes = profiles.select(
        "user_id", "state", age("birth_date", as_of_year).alias("age")
    )
    users = graph.friend_counts.toDF("user_id", "size").join(
        attributes, "user_id", "left"
    )
    links = both_directions(
        graph.attach_to_ends(graph.friendships, users), "state", "age", "size"
    )
    return links.selectExpr(
        f"{_symmetric_correlation('age')} AS age_correlation",
        "avg(abs(age - friend_age)) AS mean_age_gap",
        "avg(int(state = friend_state)) AS same_state_share",
        f"{_symmetric_correlation('size')} AS friend_count_correlation",
    )


def household_friendships(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Count internal friendships and distinct outside friends per shared (state, address).

    Only existing friendships are joined. Residents are never self-joined, so a placeholder
    address shared by millions of profiles does not cause a row explosion.
    """
    households = profiles.filter("state <> '' AND address <> ''").selectExpr(
        "user_id", "struct(state, address) AS home"
    )
    links = both_directions(graph.attach_to_ends(graph.friendships, households), "home")
    household_links = links.filter("home IS NOT NULL").selectExpr(
        "home.*",
        "if(home <=> friend_home, NULL, friend_id) AS outsider",
        "false AS is_resident",
    )
    return (
        household_links.union(households.selectExpr("home.*", "NULL", "true"))
        .groupBy("state", "address")
        .agg(
            F.expr("count_if(is_resident) AS resident_count"),
            F.expr(
                "count_if(NOT is_resident AND outsider IS NULL) div 2 AS inside_friendships"
            ),
            F.expr("count(DISTINCT outsider) AS outside_friends"),
        )
        .filter("resident_count >= 2")
    )


def _links_with_states(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    with_states = graph.attach_to_ends(
        mutual_counts(graph), profiles.select("user_id", "state")
    )
    return both_directions(with_states, "state")


def _symmetric_correlation(column: str) -> str:
    """Return SQL for the correlation of ``column`` between friends; null if undefined.

    Both endpoints have the same variance, so the correlation equals the regression slope.
    """
    return f"regr_slope(friend_{column}, {column})"
