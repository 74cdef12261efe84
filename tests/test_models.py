"""Test that models match or beat simple baselines on holdout rows, with no data leakage."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest

from kithnet.errors import NotConvergedError
from kithnet.learning.gaussian import Gaussian
from kithnet.learning.segments import user_segments
from kithnet.queries import inputs, models
from kithnet.queries.sql_terms import age_sql
from tests import odd_network
from tests.brute_force import area_under_curve
from tests.helpers import assert_same_rows, collect_sorted_rows, write_tables
from tests.query_runs import NetworkFixture, submit_queries

SUPERVISED_QUERIES = [
    "friendship_prediction",
    "unfriend_prediction",
    "age_inference",
    "state_inference",
]
UNSUPERVISED_QUERIES = ["user_segments", "user_embeddings", "unusual_account_scores"]


@pytest.fixture(scope="module")
def network(spark, medium_dir):
    with submit_queries(
        spark, medium_dir, SUPERVISED_QUERIES + UNSUPERVISED_QUERIES
    ) as futures:
        yield NetworkFixture(medium_dir, futures)


def count_mutual_friends(network, a, b):
    return len(network.friends.get(a, set()) & network.friends.get(b, set()))


def get_changed_entries(network, change_kind):
    select_body = (
        f"user_id, friend_id FROM friend_changes WHERE change_kind = '{change_kind}'"
    )
    return set(network.select(select_body))


def assert_ranks_well(rows, baseline_fn, calibration):
    assert all(
        0 <= score <= 1 and is_holdout == (b % 5 == 0)
        for _, b, _, is_holdout, score in rows
    )
    holdout_rows = [row for row in rows if row[3]]
    labels = [row[2] for row in holdout_rows]
    scores = [row[4] for row in holdout_rows]
    baseline_auc = area_under_curve(
        (baseline_fn(a, b) for a, b, *_ in holdout_rows), labels
    )
    assert area_under_curve(scores, labels) >= baseline_auc - 0.03
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=calibration)


def test_friendship_prediction(network):
    rows = network.result("friendship_prediction")
    adds = get_changed_entries(network, "add")
    non_friend_pairs = network.select(
        "least(user_id, other_id), greatest(user_id, other_id) FROM pair_requests"
        " WHERE user_id <> other_id EXCEPT SELECT user_a, user_b FROM friendships"
    )
    assert [row[:3] for row in rows] == [
        (a, b, {(a, b), (b, a)} <= adds) for a, b in non_friend_pairs
    ]
    assert_ranks_well(
        rows, lambda a, b: count_mutual_friends(network, a, b), calibration=0.05
    )


def test_unfriend_prediction(network):
    rows = network.result("unfriend_prediction")
    removals = get_changed_entries(network, "remove")
    pairs = network.select("user_a, user_b FROM friendships")
    labelled_pairs = [
        (a, b, (a, b) in removals or (b, a) in removals) for a, b in pairs
    ]
    assert [row[:3] for row in rows] == labelled_pairs
    assert_ranks_well(
        rows, lambda a, b: -count_mutual_friends(network, a, b), calibration=0.02
    )


def predictions_with_baseline(network, rows, agg_fn):
    """Yield the label, prediction and friend-aggregate baseline for each holdout user."""
    train_labels = {
        user: label
        for user, label, is_holdout, _ in rows
        if label is not None and not is_holdout
    }
    global_baseline = agg_fn(list(train_labels.values()))
    for user, label, is_holdout, predicted in rows:
        assert is_holdout == (label is not None and user % 5 == 0)
        if is_holdout:
            friend_labels = [
                train_labels[f]
                for f in network.friends.get(user, ())
                if f in train_labels
            ]
            yield label, predicted, (
                agg_fn(friend_labels) if friend_labels else global_baseline
            )


def test_age_inference(network):
    rows = network.result("age_inference")
    ages = network.select(f"user_id, {age_sql('birth_date')} FROM user_profiles")
    assert [row[:2] for row in rows] == ages
    assert np.isfinite([row[3] for row in rows]).all()
    labels, predicted, baseline = np.array(
        list(predictions_with_baseline(network, rows, np.mean))
    ).T
    assert np.linalg.norm(predicted - labels) <= np.linalg.norm(baseline - labels)


@pytest.mark.parametrize("spread", [0, 3])
def test_age_inference_does_not_clip_negative_ages(spark, tmp_path, spread):
    rng, links, profiles = Random(1), [], []
    for cluster in range(400):
        users = range(len(profiles), len(profiles) + rng.randint(5, 20))
        birth_year = 2060 if cluster % 20 == 0 else rng.randint(1950, 2005)
        profiles += [
            (n, "", "", "", f"1/1/{birth_year + rng.randint(0, spread)}") for n in users
        ]
        links += permutations(users, 2)
    data_dir = write_tables(
        tmp_path, {"friend_links": links, "user_profiles": profiles}
    )
    rows = collect_sorted_rows(models.age_inference(spark, data_dir))
    labels, predicted, baseline = np.array(
        list(predictions_with_baseline(NetworkFixture(data_dir, {}), rows, np.mean))
    ).T
    assert len(labels) >= 500 and labels.min() <= -40
    assert np.linalg.norm(predicted - labels) <= 1.05 * np.linalg.norm(
        baseline - labels
    )


def test_segmentation_raises_when_not_converged(spark, small_dir):
    with pytest.raises(NotConvergedError):
        user_segments(inputs.read_friend_graph(spark, small_dir), max_steps=1)


def test_state_inference(network):
    def get_mode(states):
        return min((-count, state) for state, count in Counter(states).items())[1]

    rows = network.result("state_inference")
    assert [row[:2] for row in rows] == network.select(
        "user_id, state FROM user_profiles"
    )
    assert {row[3] for row in rows} <= {row[1] for row in rows if not row[2]} - {None}
    labels, predicted, baseline = np.array(
        list(predictions_with_baseline(network, rows, get_mode)), object
    ).T
    assert np.mean(predicted == labels) >= np.mean(baseline == labels) - 0.03


def test_user_segments_are_compact(network):
    users, degrees, clustering, isolation, segment_ids = map(
        np.array, zip(*network.result("user_segments"))
    )
    assert users.tolist() == sorted(network.friends)
    features = np.column_stack([np.log(degrees), clustering, isolation])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment_ids == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segment_ids) >= 0.95
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_embeddings_are_more_similar_for_friends_than_non_friends(network):
    rows = network.result("user_embeddings")
    friends = network.friends
    assert [row[:2] for row in rows] == sorted(
        (user, len(friends[user])) for user in friends
    )
    vectors = {user: np.array(embedding) for user, _, embedding in rows}
    assert all(
        len(v) == 32 and abs(np.linalg.norm(v) - 1) < 1e-9 for v in vectors.values()
    )
    rng, users = Random(0), sorted(friends)
    pairs = [(a, b) for a in friends for b in friends[a]]
    pairs += [rng.sample(users, 2) for _ in range(20_000)]
    similarities = (vectors[a] @ vectors[b] for a, b in pairs)
    assert area_under_curve(similarities, (b in friends[a] for a, b in pairs)) >= 0.9


def test_mass_inviters_are_flagged_as_anomalies(network):
    rows = network.result("unusual_account_scores")
    inviters = network.select(
        "DISTINCT user_id FROM friend_changes WHERE change_kind = 'add' AND changed_at IS NOT NULL"
        " GROUP BY user_id, time_bucket(INTERVAL 10 MINUTES, changed_at)"
        " HAVING count(DISTINCT friend_id) >= 20"
    )
    hub = max(network.friends, key=lambda user: len(network.friends[user]))
    known_anomalies = {hub} | {user for (user,) in inviters}
    flagged = {user for user, _, is_unusual, _ in rows if is_unusual}
    assert len(known_anomalies) > 1 and known_anomalies <= flagged
    assert len(flagged) <= 0.02 * len(rows)
    assert (
        area_under_curve(
            (row[1] for row in rows), (row[0] in known_anomalies for row in rows)
        )
        > 0.99
    )


def test_holdout_labels_do_not_leak_into_predictions(skewed, odd_dir, tmp_path_factory):
    tables = odd_network.generate_tables()
    changes = [c for c in tables["friend_changes"] if None in c[1:3] or max(c[1:3]) % 5]
    profiles = [
        p if p[0] % 5 else (*p[:3], "XX", "1/1/1900") for p in tables["user_profiles"]
    ]
    filtered_changes_dir = write_tables(
        tmp_path_factory.mktemp("a"), tables | {"friend_changes": changes}
    )
    masked_profiles_dir = write_tables(
        tmp_path_factory.mktemp("b"), tables | {"user_profiles": profiles}
    )
    with (
        submit_queries(skewed, odd_dir, SUPERVISED_QUERIES) as original_futures,
        submit_queries(
            skewed, filtered_changes_dir, SUPERVISED_QUERIES[:2]
        ) as pair_futures,
        submit_queries(
            skewed, masked_profiles_dir, SUPERVISED_QUERIES[2:]
        ) as user_futures,
    ):
        for name in SUPERVISED_QUERIES:
            before = NetworkFixture(odd_dir, original_futures).result(name)
            after = NetworkFixture(odd_dir, pair_futures | user_futures).result(name)
            assert before != after
            assert_same_rows([row[-1:] for row in after], [row[-1:] for row in before])


def test_gaussian_distance_matches_mahalanobis_distance(spark):
    points = np.random.default_rng(0).normal(size=(50, 3)) @ [
        [9, 4, 0],
        [0, 5, -3],
        [0, 0, 7],
    ]
    df = spark.createDataFrame(points.tolist(), ["x", "y", "z"])
    centered = points - points.mean(axis=0)
    squared_distances = (
        centered @ np.linalg.inv(np.cov(points.T, bias=True)) * centered
    ).sum(axis=1)
    distances = collect_sorted_rows(df.select(Gaussian.fit(df, df.columns).distance()))
    assert [distance for (distance,) in distances] == pytest.approx(
        sorted(squared_distances**0.5), rel=1e-3
    )
