"""Anomaly detection for accounts with unusual friend lists, such as spam or fake accounts."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.dates import birth_year, period_number
from kithnet.learning.gaussian import Gaussian
from kithnet.operators.changes import USABLE_FRIEND_CHANGE
from kithnet.operators.graph import FriendGraph, both_directions
from kithnet.operators.lists import list_reciprocity
from kithnet.operators.triangles import mutual_counts
from kithnet.plans.staging import materialize

# Smooth ratios by adding 2 to the denominator, so one or two friends can't produce extreme values.
ANOMALY_FEATURES = {
    "list_size": "log1p(lists_count)",
    "unanswered_entries": "log1p(lists_count - friend_count)",
    "friends_without_mutual": "lone_count / (friend_count + 2)",
    "friends_in_other_states": "elsewhere_count / (friend_count + 2)",
    "friends_of_other_ages": "other_age_count / (friend_count + 2)",
    "recent_adds": "log1p(add_count)",
    "add_burst": "log1p(burst_size)",
    "removed_by_others": "log1p(removed_count)",
}

_BURST_WINDOW = timedelta(minutes=10)
_AGE_GAP_YEARS = 15


def detect_anomalous_accounts(
    links: DataFrame,
    profiles: DataFrame,
    changes: DataFrame,
    inlier_fraction: float = 0.975,
) -> DataFrame:
    """Return ``(user_id, score, is_unusual, main_trait)`` for every account in any input.

    Fits a Gaussian to ``ANOMALY_FEATURES``, then refits it on the ``inlier_fraction`` of accounts
    closest to the mean, so outliers can't be masked by inflating the covariance. ``score`` is the
    Mahalanobis distance, and ``main_trait`` is the feature that deviates most from its mean.
    ``is_unusual`` flags scores more than twice the typical inlier score.
    """
    features = materialize(build_account_features(links, profiles, changes), "traits")
    initial_scores = features.withColumn(
        "score", Gaussian.fit(features, list(ANOMALY_FEATURES)).distance()
    )
    (inlier_threshold,) = initial_scores.selectExpr(
        f"percentile_approx(score, {inlier_fraction}D)"
    ).first()
    inlier_model = Gaussian.fit(
        initial_scores.filter(F.col("score") <= inlier_threshold),
        list(ANOMALY_FEATURES),
    )
    return features.withColumn("score", inlier_model.distance()).select(
        "user_id",
        "score",
        F.expr(f"score > 2 * sqrt({len(ANOMALY_FEATURES)}) AS is_unusual"),
        inlier_model.farthest_column().alias("main_trait"),
    )


def build_account_features(
    links: DataFrame, profiles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``user_id`` and one column per feature in ``ANOMALY_FEATURES``."""
    metric_dfs = [
        list_reciprocity(links).select("user_id", "lists_count", "friend_count"),
        _count_dissimilar_friends(FriendGraph.from_links(links), profiles),
        *_aggregate_recent_activity(changes.filter(USABLE_FRIEND_CHANGE)),
        profiles.select("user_id"),
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return (
        metrics.groupBy("user_id")
        .agg(
            *(
                F.expr(f"ifnull(max({name}), 0) AS {name}")
                for name in metrics.columns[1:]
            )
        )
        .selectExpr(
            "user_id", *(f"{expr} AS {name}" for name, expr in ANOMALY_FEATURES.items())
        )
    )


def _count_dissimilar_friends(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    users = profiles.select("user_id", "state", birth_year("birth_date").alias("born"))
    return (
        both_directions(
            graph.attach_to_ends(mutual_counts(graph), users), "state", "born"
        )
        .groupBy("user_id")
        .agg(
            F.expr("count_if(mutual_count = 0) AS lone_count"),
            F.expr("count_if(state <> friend_state) AS elsewhere_count"),
            F.expr(
                f"count_if(abs(born - friend_born) > {_AGE_GAP_YEARS}) AS other_age_count"
            ),
        )
    )


def _aggregate_recent_activity(changes: DataFrame) -> list[DataFrame]:
    adds = (
        changes.filter("change_kind = 'add'")
        .groupBy("user_id", period_number("changed_at", _BURST_WINDOW))
        .agg(F.expr("count(DISTINCT friend_id) AS added"))
        .groupBy("user_id")
        .agg(F.expr("sum(added) AS add_count"), F.expr("max(added) AS burst_size"))
    )
    removals = (
        changes.filter("change_kind = 'remove'")
        .groupBy("friend_id")
        .agg(F.expr("count(DISTINCT user_id)"))
    )
    return [adds, removals.toDF("user_id", "removed_count")]
