"""A quality classifier trained on pairwise document preferences.

Under the Bradley-Terry model (1952), one document is preferred to another with probability
``sigmoid(strength - other strength)``. Strength is linear in the text features, so the weights are
fitted by minimising the logistic loss on each pair's feature differences: first for the
:mod:`~kithnet.llm.style` features, then for the :mod:`~kithnet.llm.wording` features. Pairs only
define a ranking, so the cutoff between good and bad is set at a quantile of all strengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, style, tasks
from kithnet.llm.logistic import fit_logistic
from kithnet.llm.wording import PairwiseComparisons, WordFeatures, fit_word_weights
from kithnet.plans.staging import materialize

# Each style feature is modelled as a linear spline with knots at these sample quantiles, so that
# both very high and very low values can be penalised.
_KNOT_QUANTILES = (0, 0.01, 0.04, 0.15, 0.5, 0.85, 0.96, 0.99, 1)

# Bin width and range of the strength histogram. The outermost bins are open-ended.
_BIN_WIDTH, _LAST_BIN = 2**-8, 2**15


@dataclass(frozen=True)
class Ranker:
    """A fitted ranking model: spline knots (``bends``), style weights and word weights."""

    bends: np.ndarray
    weights: np.ndarray
    word_weights: np.ndarray

    def strengths(self, column: pa.Array) -> np.ndarray:
        style_scores = (
            features(style.extract_features(column), self.bends) * self.weights
        ).sum(1)
        return style_scores + WordFeatures.of(column).strengths(self.word_weights)


@dataclass(frozen=True)
class Cutoff:
    """The minimum ``strength`` to keep, and the fraction (``share``) of the corpus below it."""

    strength: float
    share: float


def features(raw_features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand the style features into a linear spline basis and append the word usage features."""
    style_features, word_usage = np.hsplit(
        raw_features.astype(np.float64), [style.NUM_STYLE_FEATURES]
    )
    widths = np.diff(knots, axis=0)
    basis = np.clip(
        (style_features[:, None] - knots[:-1]) / np.where(widths > 0, widths, np.inf),
        0,
        1,
    )
    return np.column_stack([basis.reshape(len(raw_features), widths.size), word_usage])


def preferences_from_labels(
    labels: DataFrame, max_labelled: int = 12_000, pairs: int = 24_000
) -> DataFrame:
    """Return up to ``pairs`` ``(winner, loser)`` id pairs, with ``quality`` 1 and 0 respectively.

    Each class contributes at most half of ``max_labelled`` ids, sampled by hash and reused evenly.
    """
    valid_labels = _unambiguous_labels(labels)
    rng = np.random.default_rng(0)
    ids_by_class = []
    for label in (1, 0):
        sample = valid_labels.filter(f"quality = {label}").orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        ids = sample.limit(max_labelled // 2).toArrow()["doc_id"].to_numpy()
        ids_by_class.append(rng.permutation(np.resize(ids, pairs)) if len(ids) else ids)
    n_pairs = min(map(len, ids_by_class))
    unique_pairs = np.unique(
        np.column_stack([class_ids[:n_pairs] for class_ids in ids_by_class]), axis=0
    )
    table = pa.table({"winner": unique_pairs[:, 0], "loser": unique_pairs[:, 1]})
    return labels.sparkSession.createDataFrame(table)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 24_000,
    penalty: float = 4.0,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` ``(winner, loser)`` pairs of ids from ``docs``.

    Pairs are sampled by hash and may be duplicated or contradictory. Pairs with a null or unknown
    id are ignored. An id with several texts uses their mean style features and the union of their
    words. With no pairs, all strengths are 0. The limit lets the ids be broadcast, so no text is
    shuffled, and at most two bytes per word bucket are collected per id, regardless of text length.
    """
    valid_pairs = preferences.selectExpr(
        "bigint(winner) AS winner", "bigint(loser) AS loser"
    ).dropna()
    sample = valid_pairs.orderBy(
        F.xxhash64("winner", "loser"), "winner", "loser"
    ).limit(max_pairs)
    sample = materialize(sample, "pairs")
    sampled_ids = F.broadcast(
        sample.selectExpr("explode(array(winner, loser)) AS doc_id")
    )
    raw_features = tasks.map_chunks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text").join(
            sampled_ids, "doc_id", "left_semi"
        ),
        _extract_features,
        "doc_id bigint, described array<float>, buckets array<smallint>",
    )
    doc_features = materialize(raw_features, "described")
    ids, raw_features = _collect_mean_features(doc_features.drop("buckets").distinct())

    pairs = np.column_stack([column.to_numpy() for column in sample.toArrow().columns])
    winner, loser = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(1)]).T
    style_features = (
        raw_features[:, : style.NUM_STYLE_FEATURES]
        if len(ids)
        else np.zeros((1, style.NUM_STYLE_FEATURES))
    )
    knots = np.quantile(style_features, _KNOT_QUANTILES, axis=0)
    feature_matrix = features(raw_features, knots)
    differences = feature_matrix[winner] - feature_matrix[loser]
    weights = fit_logistic(differences, np.ones(len(winner)), penalty)
    comparisons = PairwiseComparisons(
        _collect_word_features(doc_features), winner, loser, differences @ weights
    )
    return Ranker(knots, weights, fit_word_weights(comparisons))


def add_strength_scores(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column computed from the full ``text``, without truncation.

    Null text scores the same as empty text. Rows are scored independently, so duplicates get the
    same score, and empty input produces empty output.
    """
    return tasks.add_computed_columns(
        docs, lambda column: [ranker.strengths(column)], "strength double"
    )


def cutoff_at_quantile(scored_docs: DataFrame, share: float) -> Cutoff:
    """Return the highest ``strength`` cutoff with at most ``share`` of all rows below it.

    Cutoffs are multiples of 1/256, so tied strengths fall on the same side.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    cutoffs, drop_fractions = _candidate_cutoffs(_histogram(scored_docs))
    index = np.searchsorted(drop_fractions, share, "right") - 1
    return Cutoff(float(cutoffs[index]), float(drop_fractions[index]))


def fit_drop_fraction(scored_docs: DataFrame, labels: DataFrame) -> float:
    """Return the ``strength`` quantile that minimises errors over all ``quality`` labels.

    Ties resolve to the middle candidate. Returns 0 if there are no labels.
    """
    labelled = scored_docs.select("doc_id", "strength").join(
        _unambiguous_labels(labels), "doc_id", "left"
    )
    bins = _histogram(labelled, "count_if(quality = 1)", "count_if(quality = 0)")
    if not bins[:, 2:].any():
        return 0.0
    extra_errors = np.cumsum(np.insert(bins[:, 2] - bins[:, 3], 0, 0))
    best_indices = np.flatnonzero(extra_errors == extra_errors.min())
    return float(_candidate_cutoffs(bins)[1][best_indices[len(best_indices) // 2]])


def classify(
    scored_docs: DataFrame, cutoff: Cutoff, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label: 1 if ``score >= threshold``, else 0.

    The score's odds are the odds of being preferred to a document at the ``cutoff``, scaled so
    that a document exactly at the cutoff scores ``threshold`` and is kept.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    meets_cutoff = F.col("strength") >= cutoff.strength
    score = 1 / (
        1 + (1 - threshold) / threshold * F.exp(cutoff.strength - F.col("strength"))
    )
    # Clamp the score so that floating-point rounding cannot push it across the threshold.
    score = F.when(meets_cutoff, F.greatest(score, F.lit(threshold))).otherwise(
        F.least(score, F.lit(float(np.nextafter(threshold, 0))))
    )
    return scored_docs.withColumns(
        {"score": score, "predicted": meets_cutoff.cast("int")}
    )


def _unambiguous_labels(labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, quality)`` for ids labelled 0 or 1, dropping ids labelled as both."""
    return (
        labels.selectExpr(
            "bigint(doc_id) AS doc_id", "try_cast(quality AS int) AS label"
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS quality"))
        .dropna()
    )


def _extract_features(chunk: pa.RecordBatch) -> tasks.Columns:
    word_features = WordFeatures.of(chunk["text"])
    buckets = arrays.to_lists(
        word_features.buckets.view(np.int16), word_features.bounds
    )
    return chunk["doc_id"], list(style.extract_features(chunk["text"])), buckets


def _collect_word_features(doc_features: DataFrame) -> WordFeatures:
    """Collect the distinct word buckets of each ``doc_id``, in ascending id order."""
    exploded = doc_features.selectExpr("doc_id", "explode_outer(buckets) AS bucket")
    buckets_by_doc = exploded.groupBy("doc_id").agg(
        F.expr("sort_array(collect_set(bucket)) AS buckets")
    )
    bucket_lists = (
        buckets_by_doc.toArrow().sort_by("doc_id")["buckets"].combine_chunks()
    )
    buckets, bounds = arrays.from_lists(bucket_lists)
    return WordFeatures(buckets.to_numpy().view(np.uint16), bounds)


def _collect_mean_features(doc_features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their mean feature vectors, collecting only one row per id."""
    n_features = style.NUM_STYLE_FEATURES + style.WORD_BUCKETS
    means = doc_features.groupBy("doc_id").agg(
        *(F.avg(F.get("described", i)) for i in range(n_features))
    )
    ids, *columns = (
        column.to_numpy() for column in means.toArrow().sort_by("doc_id").columns
    )
    return ids, np.column_stack(columns)


def _histogram(scored_docs: DataFrame, *count_exprs: str) -> np.ndarray:
    """Return sorted ``(bin index, row count, *count_exprs)`` rows for non-empty strength bins."""
    bin_expr = (
        f"greatest({-_LAST_BIN}, least({_LAST_BIN}, floor(strength / {_BIN_WIDTH}D)))"
    )
    bins = (
        scored_docs.groupBy(F.expr(bin_expr))
        .agg(*map(F.expr, ["count(*)", *count_exprs]))
        .collect()
    )
    return np.array(sorted(bins), np.int64).reshape(-1, 2 + len(count_exprs))


def _candidate_cutoffs(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return cutoffs below, midway between and above the bins, and the row fraction below each."""
    if not len(bins):
        return np.zeros(1), np.zeros(1)
    bin_ids = bins[:, 0]
    rows_below = np.cumsum(np.insert(bins[:, 1], 0, 0))
    cutoffs = np.concatenate(
        [bin_ids[:1], (bin_ids[:-1] + bin_ids[1:]) // 2 + 1, bin_ids[-1:] + 1]
    )
    return cutoffs * _BIN_WIDTH, rows_below / rows_below[-1]
