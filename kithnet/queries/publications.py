"""Queries that publish pseudonymised and sharded versions of the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.functions.lists import format_list
from kithnet.jobs import publications
from kithnet.plans.staging import scratch_path
from kithnet.queries.inputs import AS_OF_YEAR
from kithnet.sources.dataset import table_path


def pseudonymised_release(
    spark: SparkSession, data_dir: str, secret: str = "preview"
) -> DataFrame:
    """Preview released records with their user IDs. A production release needs its own secret."""
    table_paths = (
        table_path(data_dir, name) for name in ("friend_links", "user_profiles")
    )
    release_path = scratch_path(spark, "release")
    aliases_path = scratch_path(spark, "aliases")
    publications.publish_anonymized_network(
        spark, *table_paths, release_path, aliases_path, secret, as_of_year=AS_OF_YEAR
    )
    users = publications.read_release(spark, release_path).join(
        spark.read.parquet(aliases_path), "alias"
    )
    return users.select(
        "user_id",
        "alias",
        "state",
        "age_band",
        F.size("friends").cast("bigint").alias("friend_count"),
        format_list("friends").alias("friend_aliases"),
    )


def network_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of 16 balanced shards and count their friends in the same shard."""
    path = scratch_path(spark, "shards")
    publications.shard_network(
        spark, table_path(data_dir, "friend_links"), path, shards=16
    )
    return (
        publications.read_shards(spark, path)
        .groupBy("user_id", "shard")
        .agg(
            F.expr("count(*) AS friend_count"),
            F.expr("count_if(friend_shard = shard) AS local_count"),
        )
    )
