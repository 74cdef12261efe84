"""Test pairwise preference ranking and quantile cutoffs. All degraded texts are synthetic."""

from __future__ import annotations

import math
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from kithnet.llm import preferences, queries, style, wording
from tests.helpers import measure_result_bytes
from tests.llm.corpora import (
    collect_by_doc_id,
    collect_and_check_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
)

NUM_GRADES = 5


def degraded_text(seed: int) -> str:
    """Generate text whose fraction of uppercase words ending in "!!" grows with ``seed % NUM_GRADES``."""
    words = generate_text(seed, 80).split()
    grade = seed % NUM_GRADES
    return " ".join(
        f"{w.upper()}!!" if i % NUM_GRADES < grade else w for i, w in enumerate(words)
    )


def texts_with_strengths(count: int) -> tuple[list[str], np.ndarray]:
    """Return same-style texts and their strengths. Of 2,197 words, 100 score +1 and 100 score -1."""
    rng = np.random.default_rng(1)
    vocabulary = rng.permutation(list(map("".join, product("abcdefghijklm", repeat=3))))
    word_ids = np.array(
        [rng.choice(len(vocabulary), 50, replace=False) for _ in range(count)]
    )
    return list(map(" ".join, vocabulary[word_ids])), 2 * (word_ids < 100).sum(1) - (
        word_ids < 200
    ).sum(1)


def sample_preference_pairs(strengths: np.ndarray, count: int) -> np.ndarray:
    """Sample ``(winner, loser)`` pairs from the Bradley-Terry model."""
    rng = np.random.default_rng(2)
    sampled_pairs = rng.integers(len(strengths), size=(count, 2))
    second_wins = (
        rng.logistic(size=count)
        > strengths[sampled_pairs[:, 0]] - strengths[sampled_pairs[:, 1]]
    )
    return np.where(second_wins[:, None], sampled_pairs[:, ::-1], sampled_pairs)


@pytest.fixture(scope="module")
def pairs() -> list[tuple[int, int]]:
    """Sample preference pairs from a Bradley-Terry model where each grade lowers strength by 1."""
    rng = np.random.default_rng(0)
    sampled_pairs = rng.integers(500, size=(8000, 2)).tolist()
    return [
        (a, b) if rng.logistic() < b % NUM_GRADES - a % NUM_GRADES else (b, a)
        for a, b in sampled_pairs
    ]


@pytest.fixture(scope="module")
def ranker(spark, pairs):
    rows = [(n, degraded_text(n)) for n in [*range(500), 7, 7]] + [(None, "no id")]
    pairs_df = spark.createDataFrame(
        pairs + [(None, 1), (1, 9999)], "winner bigint, loser bigint"
    )
    return preferences.fit_ranker(make_documents_df(spark, rows), pairs_df)


def test_strengths_of_unseen_texts_are_recovered_from_noisy_pairs(ranker):
    strengths = ranker.strengths(
        pa.array([degraded_text(n) for n in range(1000, 1500)])
    )
    mean_by_grade = strengths.reshape(-1, NUM_GRADES).mean(0)
    assert np.diff(mean_by_grade) == pytest.approx([-1] * (NUM_GRADES - 1), abs=0.15)


def test_weights_minimise_pairwise_logistic_loss(ranker, pairs):
    raw_features = style.extract_features(
        pa.array([degraded_text(n) for n in range(500)])
    )
    features = preferences.features(raw_features, ranker.bends)
    neg_gradient = sum(
        (features[winner] - features[loser])
        / (1 + math.exp((features[winner] - features[loser]) @ ranker.weights))
        for winner, loser in pairs
    )
    assert neg_gradient == pytest.approx(4.0 * ranker.weights, abs=1e-3)


def test_word_based_preferences_generalise_to_unseen_texts(spark):
    texts, true_strengths = texts_with_strengths(4000)
    docs = make_documents_df(spark, list(enumerate(texts[:3000])))
    pairs_df = spark.createDataFrame(
        sample_preference_pairs(true_strengths[:3000], 20_000).tolist(),
        ["winner", "loser"],
    )
    strengths = preferences.fit_ranker(docs, pairs_df).strengths(pa.array(texts[3000:]))
    assert np.corrcoef(strengths, true_strengths[3000:])[0, 1] >= 0.75


def test_uninformative_words_get_negligible_weight():
    features = wording.WordFeatures.of(pa.array(texts_with_strengths(2000)[0]))
    winner, loser = sample_preference_pairs(
        np.random.default_rng(3).normal(size=2000), 20_000
    ).T
    weights = wording.fit_word_weights(
        wording.PairwiseComparisons(features, winner, loser, np.zeros(20_000))
    )
    assert features.strengths(weights).std() < 0.01


def test_word_weights_minimise_pairwise_logistic_loss():
    texts = ["Ab, ab; cd", None, "", "12 ?", "cd ef é", "AB ef", "é"]
    vocabulary = ["ab", "cd", "ef", "é"]
    features = np.array(
        [[word in (text or "").lower() for word in vocabulary] for text in texts]
    )
    features = features / np.sqrt(np.maximum(features.sum(1, keepdims=True), 1))
    winner, loser = sample_preference_pairs(np.arange(7.0), 200).T
    margins = np.linspace(-1, 1, 200)
    comparisons = wording.PairwiseComparisons(
        wording.WordFeatures.of(pa.array(texts)), winner, loser, margins
    )
    bucket_weights = comparisons.fit(0.5, np.zeros(wording.NUM_BUCKETS))
    weights = wording.WordFeatures.of(pa.array(vocabulary)).strengths(bucket_weights)
    differences = features[winner] - features[loser]
    neg_gradient = differences.T @ (1 / (1 + np.exp(margins + differences @ weights)))
    assert np.count_nonzero(bucket_weights) == 4 and neg_gradient == pytest.approx(
        0.5 * weights, abs=1e-3
    )


def test_features_of_skewed_doc_id_are_averaged_before_collect(spark):
    rows = [(1, generate_text(n, 20)) for n in range(5000)] + [(2, "BUY NOW!!")]
    docs = make_documents_df(spark, rows)
    pairs_df = spark.sql("SELECT 1L AS winner, 2L AS loser")
    rankers = []
    result_bytes = measure_result_bytes(
        spark, lambda: rankers.append(preferences.fit_ranker(docs, pairs_df))
    )
    raw_features = style.extract_features(pa.array([text for _, text in rows]))
    assert result_bytes < raw_features.nbytes / 10
    mean_features = np.array([raw_features[:-1].mean(0, np.float64), raw_features[-1]])[
        :, : style.NUM_STYLE_FEATURES
    ]
    assert rankers[0].bends[[0, -1]] == pytest.approx(np.sort(mean_features, axis=0))


def test_style_features_match_hand_computed_values():
    (row,) = style.extract_features(pa.array(["Ab ab ab ab. 12 #!\n"]))
    char_class_features = [math.sqrt(count / 19) for count in (1, 7, 1, 2, 5, 1, 1, 1)]
    word_features = [
        1 / 6,
        0,
        0,
        math.log(7),
        math.log(1 + 13 / 6),
        1,
        0,
        1 / 6,
        1 / 6,
        2 / 6,
    ]
    assert row[: style.NUM_STYLE_FEATURES] == pytest.approx(
        char_class_features + word_features
    )
    assert (row[style.NUM_STYLE_FEATURES :] ** 2).sum() == pytest.approx(1)


def test_labels_produce_bounded_positive_negative_pairs(spark):
    rows = [(n, n % 2) for n in range(100)] + [(0, 1), (None, 1), (200, None), (201, 7)]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
    winners, losers = zip(
        *preferences.preferences_from_labels(labels, pairs=300).collect()
    )
    assert (set(winners), set(losers)) == (set(range(1, 100, 2)), set(range(2, 100, 2)))
    limited_pairs = preferences.preferences_from_labels(
        labels, max_labelled=10
    ).collect()
    assert len({doc_id for pair in limited_pairs for doc_id in pair}) == 10


def test_quantile_cutoff_keeps_ties_together_and_maps_to_threshold(spark):
    strengths = [-500.0, -2.0, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 4.0, 900.0]
    scored_df = spark.createDataFrame(
        list(enumerate(strengths)), "doc_id bigint, strength double"
    )
    for quantile, num_dropped in ((0.1, 1), (0.2, 2), (0.4, 2), (0.5, 5), (0.95, 9)):
        cutoff = preferences.cutoff_at_quantile(scored_df, quantile)
        assert (cutoff.share, sum(s < cutoff.strength for s in strengths)) == (
            num_dropped / 10,
            num_dropped,
        )
    rows = preferences.classify(
        scored_df, preferences.Cutoff(0.5, 0.2), threshold=0.3
    ).collect()
    assert (
        [row.predicted for row in rows]
        == [row.score >= 0.3 for row in rows]
        == [0, 0] + [1] * 8
    )
    odds = [3 / 7 * math.exp(min(strength - 0.5, 700)) for strength in strengths]
    assert [row.score for row in rows] == pytest.approx([o / (1 + o) for o in odds])
    labels = scored_df.selectExpr("doc_id", "int(doc_id > 5 OR doc_id = 1) AS quality")
    assert preferences.fit_drop_fraction(scored_df, labels) == 0.6


def test_edge_case_rows_are_scored(spark, ranker):
    scored_df = preferences.add_strength_scores(
        make_documents_df(spark, edge_case_rows()), ranker
    )
    result = collect_and_check_columns(
        preferences.classify(scored_df, preferences.cutoff_at_quantile(scored_df, 0.5))
    )
    assert len(result) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in result
    )
    scores = {(row["text"] or "", row["score"]) for row in result}
    assert len(scores) == len({text for text, _ in scores})


def test_all_documents_are_kept_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    labels = empty_df.selectExpr("doc_id", "1 AS quality")
    ranker = preferences.fit_ranker(
        empty_df, preferences.preferences_from_labels(labels)
    )
    for rows in ([], [(1, "text"), (2, None)]):
        scored_df = preferences.add_strength_scores(
            make_documents_df(spark, rows), ranker
        )
        cutoff = preferences.cutoff_at_quantile(
            scored_df, preferences.fit_drop_fraction(scored_df, labels)
        )
        result = collect_and_check_columns(preferences.classify(scored_df, cutoff))
        assert [row["predicted"] for row in result] == [1] * len(rows)


def test_query_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = collect_by_doc_id(queries.quality_scores(spark, data_dir))
    assert all(
        r["held_out"] == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, r in result.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result.values())
    labelled_rows = [
        (row["quality"], result[row["doc_id"]]) for row in table(data_dir, "labels")
    ]
    y_true, y_pred = np.array(
        [(label, row["predicted"]) for label, row in labelled_rows if row["held_out"]]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.98
    assert y_pred[y_true == 0].mean() <= 0.1
