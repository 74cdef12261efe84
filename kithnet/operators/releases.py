"""Pseudonymize user ids and generalize profiles to suppress small groups."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.dates import age, age_band
from kithnet.operators.graph import FriendGraph, both_directions
from kithnet.plans.ranking import with_exclusive_prefix_sum
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize

GROUP = ["state", "age_band"]


def users_with_age_bands(
    graph: FriendGraph, profiles: DataFrame, as_of_year: int | None
) -> DataFrame:
    """Return ``(user_id, state, age_band)`` for every user with a profile or a friend."""
    with_age = profiles.withColumn("age", age("birth_date", as_of_year))
    with_age_band = with_age.select(
        "user_id", "state", age_band("age").alias("age_band")
    )
    return with_age_band.join(graph.friend_counts.select("user_id"), "user_id", "full")


def with_aliases(users: DataFrame, secret: str) -> DataFrame:
    """Add ``alias``, a 1-based row number ordered by a keyed hash of the user id."""
    # Pass the key as a row rather than a literal to keep it out of query plans and event logs.
    key_df = users.sparkSession.createDataFrame(
        [(sha256(secret.encode()).hexdigest(),)], "key string"
    )
    hashed = users.withColumn(
        "draw", F.unhex(F.sha2(F.concat(key_df.scalar(), "user_id"), 256))
    )
    numbered = with_exclusive_prefix_sum(hashed, ["draw"], "1")
    return numbered.select(*users.columns, F.expr("before + 1 AS alias"))


def without_small_groups(users: DataFrame, min_group_size: int) -> DataFrame:
    """Suppress ``age_band``, then ``state`` if needed, in groups smaller than ``min_group_size``.

    Null is treated as a regular grouping value. The fully suppressed group may remain too small.
    """
    group_mapping = (
        users.groupBy(*GROUP)
        .count()
        .selectExpr("*", f"if(count < {min_group_size}, NULL, age_band) AS band")
        .selectExpr(
            "struct(state, age_band) AS group",
            f"if(sum(count) OVER (PARTITION BY state, band) < {min_group_size}, NULL, state) AS state",
            "band AS age_band",
        )
    )
    members = users.withColumn("group", F.struct(*GROUP)).drop(*GROUP)
    return skew_join(members, materialize(group_mapping, "groups"), "group").drop(
        "group"
    )


def small_groups(users: DataFrame, min_group_size: int) -> DataFrame:
    """Return groups smaller than ``min_group_size`` that have a non-null state or age band."""
    return (
        users.dropna("all", subset=GROUP)
        .groupBy(*GROUP)
        .count()
        .filter(f"count < {min_group_size}")
    )


def pseudonymize_friend_lists(graph: FriendGraph, aliases: DataFrame) -> DataFrame:
    """Return ``(user_id, friends)`` for every user in the ``(user_id, alias)`` mapping.

    All ids are replaced with aliases, and ``friends`` is sorted by ascending alias.
    """
    aliased_pairs = graph.attach_to_ends(graph.friendships, aliases, "inner")
    edges = both_directions(
        aliased_pairs.selectExpr("alias_a AS user_a", "alias_b AS user_b")
    )
    return (
        edges.union(aliases.selectExpr("alias", "NULL"))
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(friend_id)) AS friends"))
    )
