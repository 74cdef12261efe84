"""Age statistics over users' friend lists.

Lists are used as is, including self-links and one-sided entries. An age is unknown if the
friend has no profile or no parseable birth year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.dates import age, age_band, birth_year
from kithnet.operators.graph import join_entries
from kithnet.plans.ranking import top_rows, top_rows_per_group
from kithnet.plans.skew import left_join_large_table
from kithnet.plans.staging import materialize


def user_ages(profiles: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Return ``(user_id, birth_year, age, address)``, by default as of the current year."""
    return profiles.select(
        "user_id",
        birth_year("birth_date").alias("birth_year"),
        age("birth_date", as_of_year).alias("age"),
        "address",
    )


def min_friend_age(
    links: DataFrame, profiles: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return ``(user_id, min_friend_age)`` per user who lists a friend; null if no age is known."""
    entries = _entries_with_friend_age(links, profiles, as_of_year)
    return entries.groupBy("user_id").agg(F.expr("min(age) AS min_friend_age"))


def youngest_friends(
    links: DataFrame, profiles: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return ``(user_id, address, youngest_id, min_friend_age)``, breaking ties by smallest id."""
    return (
        _youngest_friend_per_user(links, profiles, as_of_year)
        .join(profiles.select("user_id", "address"), "user_id", "left")
        .select("user_id", "address", "youngest_id", "min_friend_age")
    )


def top_users_by_youngest_friend(
    links: DataFrame,
    profiles: DataFrame,
    k: int = 10,
    as_of_year: int | None = None,
    drop_unknown: bool = False,
) -> DataFrame:
    """Return ``(place, user_id, address, min_friend_age)`` for the top ``k`` by minimum friend age.

    Users with no known friend ages rank first, unless ``drop_unknown`` is set.
    """
    min_ages = min_friend_age(links, profiles, as_of_year)
    if drop_unknown:
        min_ages = min_ages.filter("min_friend_age IS NOT NULL")
    top_users = left_join_large_table(_top_k_oldest(min_ages, k), profiles, "user_id")
    return top_users.select("place", "user_id", "address", "min_friend_age")


def oldest_youngest_friend_pairs(
    links: DataFrame, profiles: DataFrame, k: int = 10, as_of_year: int | None = None
) -> DataFrame:
    """Return the top ``k`` users by minimum known friend age, with the user and friend names."""
    known_ages = _youngest_friend_per_user(links, profiles, as_of_year).filter(
        "min_friend_age IS NOT NULL"
    )
    top_users = _top_k_oldest(known_ages, k)
    names = profiles.selectExpr("user_id AS youngest_id", "name AS youngest_name")
    friends = left_join_large_table(
        top_users.select("place", "youngest_id"), names, "youngest_id"
    )
    return (
        left_join_large_table(top_users.drop("youngest_id"), profiles, "user_id")
        .join(friends, "place")
        .select(
            "place",
            "user_id",
            "name",
            "address",
            "youngest_id",
            "youngest_name",
            "min_friend_age",
        )
    )


def oldest_youngest_friend_per_state(
    links: DataFrame, profiles: DataFrame, k: int = 10, as_of_year: int | None = None
) -> DataFrame:
    """Return each state's top ``k`` residents by minimum known friend age."""
    residents = (
        min_friend_age(links, profiles, as_of_year)
        .join(profiles, "user_id")
        .filter("min_friend_age IS NOT NULL AND state IS NOT NULL")
    )
    top_users = top_rows_per_group(
        residents, ["state"], [F.desc("min_friend_age"), "user_id"], k
    )
    return top_users.select("state", "place", "user_id", "address", "min_friend_age")


def friend_age_stats(
    links: DataFrame, profiles: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return each user's own age, friend list size and summary statistics of known friend ages.

    The exact median buffers one count per distinct age, so its state stays small even for a hub.
    """
    stats = (
        _entries_with_friend_age(links, profiles, as_of_year, distinct=True)
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS listed_count"),
            F.expr("count(age) AS known_count"),
            F.expr("min(age) AS min_age"),
            F.expr("max(age) AS max_age"),
            F.expr("avg(age) AS mean_age"),
            F.expr("median(age) AS median_age"),
        )
    )
    own_ages = user_ages(profiles, as_of_year).selectExpr("user_id", "age AS own_age")
    return stats.join(own_ages, "user_id", "left").select(
        "user_id", "own_age", *stats.columns[1:]
    )


def youngest_friend_rollup(
    links: DataFrame, profiles: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Roll up the minimum friend age of all profiles by state and age band, by state, and overall."""
    users = (
        profiles.withColumn("age", age("birth_date", as_of_year))
        .select("user_id", "state", age_band("age").alias("age_band"))
        .join(min_friend_age(links, profiles, as_of_year), "user_id", "left")
    )
    grain_expr = (
        "CASE grouping_id() WHEN 0 THEN 'state_band' WHEN 1 THEN 'state' ELSE 'all' END"
    )
    totals = users.rollup("state", "age_band").agg(
        F.expr("count(*) AS user_count"),
        F.expr("count(min_friend_age) AS known_count"),
        F.expr("avg(min_friend_age) AS mean_min_age"),
        F.expr("max(min_friend_age) AS max_min_age"),
        F.expr(f"{grain_expr} AS grain"),
    )
    return totals.select("grain", *totals.columns[:-1])


def _entries_with_friend_age(
    links: DataFrame,
    profiles: DataFrame,
    as_of_year: int | None,
    distinct: bool = False,
) -> DataFrame:
    ages = _ages_by_friend(profiles, as_of_year)
    return join_entries(links, ages, "friend_id", "left", distinct=distinct)


def _ages_by_friend(profiles: DataFrame, as_of_year: int | None) -> DataFrame:
    return profiles.select("user_id", age("birth_date", as_of_year)).toDF(
        "friend_id", "age"
    )


def _youngest_friend_per_user(
    links: DataFrame, profiles: DataFrame, as_of_year: int | None
) -> DataFrame:
    # Pack age and id into one decimal to avoid the sort-based aggregation that min(struct) needs.
    rank_expr = f"cast(age AS decimal(11)) * {2**64} + friend_id + {2**63} AS rank"
    ranks = _ages_by_friend(profiles, as_of_year).selectExpr("friend_id", rank_expr)
    return (
        join_entries(links, ranks, "friend_id", "left", distinct=False)
        .groupBy("user_id")
        .agg(F.expr("min(rank) AS rank"))
        .withColumn("rest", F.expr(f"pmod(rank, {2**64})"))
        .selectExpr(
            "user_id",
            f"bigint(rest - {2**63}) AS youngest_id",
            f"(rank - rest) div {2**64} AS min_friend_age",
        )
    )


def _top_k_oldest(min_ages: DataFrame, k: int) -> DataFrame:
    order = [F.desc_nulls_first("min_friend_age"), "user_id"]
    return materialize(top_rows(min_ages, order, k), "age-ranking")
