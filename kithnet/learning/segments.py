"""Segment users into social roles by friend count and local graph structure."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.errors import NotConvergedError
from kithnet.learning.models import with_feature_vector
from kithnet.operators.graph import FriendGraph
from kithnet.operators.structure import local_clustering
from kithnet.plans.staging import materialize_measured

SEGMENT_FEATURES = ("ln(friend_count)", "clustering", "lone_share")


def user_segments(
    graph: FriendGraph, num_segments: int = 6, seed: int = 0, max_steps: int = 1000
) -> DataFrame:
    """Run k-means and return ``(user_id, friend_count, clustering, lone_share, segment)``.

    The three features are scaled to unit variance so that they carry equal weight. Raises
    ``NotConvergedError`` if k-means does not converge within ``max_steps`` iterations.
    """
    users = local_clustering(graph).selectExpr(
        "user_id",
        "friend_count",
        "clustering",
        "lone_count / friend_count AS lone_share",
    )
    stddev_exprs = {
        f"spread_{i}": f"stddev_pop({expr})" for i, expr in enumerate(SEGMENT_FEATURES)
    }
    users, stddevs = materialize_measured(users, "traits", **stddev_exprs)
    if not any(stddevs.values()):
        return users.withColumn("segment", F.lit(0))
    scaled = [
        f"{expr} / {stddevs[name] or 1.0}D"
        for name, expr in zip(stddev_exprs, SEGMENT_FEATURES)
    ]
    features_df = with_feature_vector(users, scaled)
    estimator = KMeans(k=num_segments, seed=seed, maxIter=max_steps + 1, tol=0.01)
    model = estimator.setPredictionCol("segment").fit(features_df)
    if model.summary.numIter > max_steps:
        raise NotConvergedError(f"the segments still moved after {max_steps} steps")
    return model.transform(features_df).drop("features")
