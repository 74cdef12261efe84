"""Queries that train a model on the network and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithnet.learning import anomalies, embeddings, segments
from kithnet.learning.friendships import predict_friendships, predict_unfriending
from kithnet.learning.profiles import infer_ages, infer_states
from kithnet.queries import inputs
from kithnet.queries.inputs import AS_OF_YEAR


def friendship_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each requested pair of non-friends becomes friends."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    requests = inputs.read_pair_requests(spark, data_dir)
    changes = inputs.friend_changes(spark, data_dir)
    return predict_friendships(graph, profiles, requests, changes)


def unfriend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each friendship is about to end."""
    graph = inputs.read_friend_graph(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return predict_unfriending(graph, profiles, inputs.friend_changes(spark, data_dir))


def age_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's age from their friends."""
    return infer_ages(
        inputs.read_friend_graph(spark, data_dir),
        inputs.profiles(spark, data_dir),
        AS_OF_YEAR,
    )


def state_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's state from their friends."""
    return infer_states(
        inputs.read_friend_graph(spark, data_dir), inputs.profiles(spark, data_dir)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by their structural role in the network."""
    return segments.user_segments(inputs.read_friend_graph(spark, data_dir))


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32-dimensional user embeddings that place friends close together."""
    return embeddings.user_embeddings(inputs.read_friend_graph(spark, data_dir))


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's anomaly score and the reason for it."""
    links = inputs.read_friend_links(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return anomalies.detect_anomalous_accounts(
        links, profiles, inputs.friend_changes(spark, data_dir)
    )
