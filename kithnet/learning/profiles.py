"""Infer users' ages and states from their friends.

Held-out values are masked before features are built, so they cannot leak into any prediction,
including a friend's. Closeness features weight each friend by 1 plus the mutual friend count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.dates import age
from kithnet.learning.models import held_out, with_residual_correction, with_probability
from kithnet.operators.graph import FriendGraph, both_directions
from kithnet.operators.triangles import mutual_counts
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize

# Each feature is a candidate correction to the friends' mean age.
AGE_FEATURES = (
    "close_mean_age - mean_age",
    "median_age - mean_age",
    "overall_age - mean_age",
    "(overall_age - mean_age) / known",
)

STATE_FEATURES = (
    "ln(votes)",
    "votes / all_votes",
    "votes = most_votes",
    "close_votes / all_close_votes",
    "ln(all_votes)",
    "ln(residents)",
)


def infer_ages(
    graph: FriendGraph, profiles: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return ``(user_id, age, held_out, predicted_age)`` for every profile.

    The prediction is the friends' mean age, falling back to the global mean, plus a learned
    residual correction. Implausible ages are not filtered or clipped.
    """
    users = _split(
        profiles.select("user_id", age("birth_date", as_of_year).alias("age")), "age"
    )
    (global_mean,) = users.selectExpr("ifnull(avg(given), 0)").first()
    friend_stats = (
        _get_friend_labels(graph, users)
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS known"),
            F.expr("avg(given) AS mean_age"),
            F.expr("sum(closeness * double(given)) / sum(closeness) AS close_mean_age"),
            F.expr("median(given) AS median_age"),
        )
    )
    examples = users.join(friend_stats, "user_id", "left").withColumn(
        "overall_age", F.lit(global_mean)
    )
    baseline = "ifnull(mean_age, overall_age)"
    predictions = with_residual_correction(
        examples, baseline, AGE_FEATURES, "given", fold_by="user_id"
    )
    return predictions.selectExpr(
        "user_id", "age", "held_out", "prediction AS predicted_age"
    )


def infer_states(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, state, held_out, predicted_state)`` for every profile.

    A single logistic regression scores each candidate state found among a user's friends, so model
    size is independent of the number of states. Users with no candidates fall back to the most
    common state.
    """
    users = _split(profiles.select("user_id", "state"), "state")
    state_counts = (
        users.filter("given IS NOT NULL")
        .groupBy("given")
        .agg(F.expr("count(*) AS residents"))
    )
    state_counts = materialize(state_counts, "states")
    most_common = state_counts.orderBy(F.desc("residents"), "given").first()

    candidates = (
        _get_friend_labels(graph, users)
        .groupBy("user_id", "given")
        .agg(F.expr("count(*) AS votes"), F.expr("sum(closeness) AS close_votes"))
        .selectExpr(
            "*",
            "sum(votes) OVER (PARTITION BY user_id) AS all_votes",
            "max(votes) OVER (PARTITION BY user_id) AS most_votes",
            "sum(close_votes) OVER (PARTITION BY user_id) AS all_close_votes",
        )
        .join(users.selectExpr("user_id", "given AS own"), "user_id")
    )
    predictions = (
        with_probability(
            skew_join(candidates, state_counts, "given"), STATE_FEATURES, "given = own"
        )
        .groupBy("user_id")
        .agg(F.expr("min(struct(-score, given)).given AS choice"))
    )
    fallback = F.lit(most_common["given"] if most_common else None)
    return users.join(predictions, "user_id", "left").select(
        "user_id",
        "state",
        "held_out",
        F.coalesce("choice", fallback).alias("predicted_state"),
    )


def _split(users: DataFrame, label_col: str) -> DataFrame:
    """Add ``held_out`` and ``given``, a copy of ``label_col`` with held-out values set to null."""
    users = users.selectExpr(
        "*", f"{label_col} IS NOT NULL AND {held_out('user_id')} AS held_out"
    )
    return users.selectExpr("*", f"if(held_out, NULL, {label_col}) AS given")


def _get_friend_labels(graph: FriendGraph, users: DataFrame) -> DataFrame:
    """Return ``(user_id, given, closeness)`` for each friend who has a training label."""
    labels = users.filter("given IS NOT NULL").selectExpr(
        "user_id AS friend_id", "given"
    )
    edges = graph.hubs.join(both_directions(mutual_counts(graph)), labels, "friend_id")
    return edges.selectExpr("user_id", "given", "1 + mutual_count AS closeness")
