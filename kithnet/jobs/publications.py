"""Jobs that publish the network for downstream consumers: anonymized, or sharded for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.errors import UnsafeReleaseError
from kithnet.operators import releases
from kithnet.operators.graph import FriendGraph, both_directions
from kithnet.operators.sharding import assign_shards
from kithnet.plans.staging import materialize, materialize_to_path, scratch_scope
from kithnet.sources.dataset import read_with_schema
from kithnet.sources.exports import ADJACENCY_LINE_EXPR, parse_adjacency_lines
from kithnet.sources.folders import Folder, publish_folder
from kithnet.sources.lines import read_lines


def publish_anonymized_network(
    spark: SparkSession,
    links_table: str,
    profiles_table: str,
    output_path: str,
    alias_path: str,
    secret: str,
    *,
    as_of_year: int | None = None,
    min_group: int = 10,
) -> None:
    """Publish a pseudonymized friend graph with names, addresses and rare profiles suppressed.

    Writes the text folder ``lists`` and the ``users`` table ``(alias, state, age_band)`` under
    ``output_path``. They are published only if ``users`` is k-anonymous with k = ``min_group``.
    The ``user_id`` to ``alias`` mapping re-identifies every user, so ``alias_path`` must be outside
    the release. Aliases are deterministic for a given ``secret`` and set of users. The graph
    structure is not anonymized.
    """
    release_prefix, alias_prefix = (
        f"{Folder(spark, path).path}/" for path in (output_path, alias_path)
    )
    if alias_prefix.startswith(release_prefix) or release_prefix.startswith(
        alias_prefix
    ):
        raise UnsafeReleaseError(
            "the alias table and the release can't lie inside each other"
        )
    if not secret:
        raise UnsafeReleaseError("the secret can't be empty")
    with (
        publish_folder(spark, output_path) as temp_path,
        publish_folder(spark, alias_path) as alias_temp_path,
        scratch_scope(spark),
    ):
        graph = FriendGraph.from_links(
            read_with_schema(spark, links_table, "friend_links")
        ).saved()
        profiles = read_with_schema(spark, profiles_table, "user_profiles")
        users = materialize(
            releases.users_with_age_bands(graph, profiles, as_of_year), "users"
        )
        users = materialize(releases.with_aliases(users, secret), "aliased")
        aliases = materialize_to_path(users.select("user_id", "alias"), alias_temp_path)

        # Partition and sort by alias so that row order doesn't leak the original ids.
        friend_lists = releases.pseudonymize_friend_lists(
            graph, aliases
        ).sortWithinPartitions("user_id")
        friend_lists.selectExpr(ADJACENCY_LINE_EXPR).write.text(f"{temp_path}/lists")
        anonymized_users = releases.without_small_groups(users, min_group).select(
            "alias", *releases.GROUP
        )
        written_users = materialize_to_path(
            anonymized_users.repartition("alias").sortWithinPartitions("alias"),
            f"{temp_path}/users",
        )
        if count := releases.small_groups(written_users, min_group).count():
            raise UnsafeReleaseError(
                f"{count} groups have fewer than {min_group} users"
            )


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read the completed output of :func:`publish_anonymized_network`.

    Returns ``(alias, state, age_band, friends)``.
    """
    Folder(spark, path).require_complete()
    friend_lists = parse_adjacency_lines(read_lines(spark, f"{path}/lists", "\n"))
    users = spark.read.parquet(f"{path}/users")
    return users.join(friend_lists.selectExpr("user_id AS alias", "friends"), "alias")


def shard_network(
    spark: SparkSession, links_table: str, output_path: str, *, shards: int = 16
) -> None:
    """Partition the friend lists into balanced ``shards``, co-locating friends where possible.

    Writes the ``directory`` lookup table ``(user_id, shard)`` and an independently readable
    partition ``lists/shard=<n>`` of ``(user_id, friend_id, friend_shard)`` for each shard.
    ``output_path`` is published only once it is complete.
    """
    with publish_folder(spark, output_path) as temp_path, scratch_scope(spark):
        graph = FriendGraph.from_links(
            read_with_schema(spark, links_table, "friend_links")
        ).saved()
        shard_lookup = materialize_to_path(
            assign_shards(graph, shards), f"{temp_path}/directory"
        )
        pairs_with_shards = graph.attach_to_ends(
            graph.friendships, shard_lookup, "inner"
        )
        edges = both_directions(materialize(pairs_with_shards, "placed"), "shard")
        sorted_edges = edges.orderBy("shard", "user_id", "friend_id")
        sorted_edges.write.partitionBy("shard").parquet(f"{temp_path}/lists")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, friend_id, friend_shard, shard)``; filters on ``shard`` prune partitions."""
    Folder(spark, path).require_complete()
    reader = spark.read.schema(
        "user_id bigint, friend_id bigint, friend_shard int, shard int"
    )
    return reader.parquet(f"{path}/lists")
