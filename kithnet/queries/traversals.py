"""Exact and approximate traversal queries on the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.operators import (
    communities,
    components,
    cores,
    distances,
    estimates,
    influence,
)
from kithnet.queries import inputs


def connected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the friend graph."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles_df = inputs.profiles(spark, data_dir)
    return components.connected_groups(graph, profiles_df)


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each user's ego network, excluding the user."""
    return components.friend_circles(inputs.read_friend_graph(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's shortest-path distance and next hop to the highest-degree user."""
    return distances.degrees_of_separation(inputs.read_friend_graph(spark, data_dir))


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's influence score from incoming friend links, to within 1%."""
    return influence.influence_scores(inputs.read_friend_links(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's core number in the k-core decomposition of the graph."""
    return cores.core_numbers(inputs.read_friend_graph(spark, data_dir))


def strong_tie_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-truss subgraph in which every friendship has at least three mutual friends."""
    return cores.strong_tie_backbone(inputs.read_friend_graph(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities with few edges between them."""
    return communities.friend_communities(inputs.read_friend_graph(spark, data_dir))


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detected community's internal and external edge counts and its modularity."""
    graph = inputs.read_friend_graph(spark, data_dir).saved()
    return communities.community_summary(graph, communities.friend_communities(graph))


def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within three hops of each user."""
    return estimates.reach_estimates(inputs.read_friend_graph(spark, data_dir), hops=3)


def approx_separation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within each distance from one to six hops."""
    return estimates.separation_curve(inputs.read_friend_graph(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of triangles in the friend graph."""
    return estimates.triangle_estimate(inputs.read_friend_graph(spark, data_dir))


def approx_broker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's betweenness centrality."""
    return distances.broker_scores(inputs.read_friend_graph(spark, data_dir))
