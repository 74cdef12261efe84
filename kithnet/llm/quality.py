"""Quality filtering by the likelihood ratio between a trusted-text model and a raw-corpus model.

Both are multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). A document's score is its log-likelihood ratio per
n-gram, and a single threshold is applied to all documents instead of resampling. Only bucket
counts are shuffled, and the model's size is fixed by the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks, texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

# Added to each bucket's observed and expected trusted counts to limit the effect of rare buckets.
_SMOOTHING_COUNT = 5.0
_CALIBRATION_FOLDS = 4

# A small sample of good documents underestimates the spread of their scores.
_MIN_MARGIN = 0.25

_OUTPUT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, log_ratio double, kept boolean"
)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket ``log(p_trusted / p_raw)``, and the minimum mean log ratio to keep a document."""

    log_ratios: np.ndarray
    threshold: float = -np.inf

    def scores(self, column: pa.Array) -> np.ndarray:
        total = np.zeros(len(column))
        count = np.zeros(len(column))
        for buckets, bounds in _hashed_ngrams(column, len(self.log_ratios)):
            total += arrays.sums(self.log_ratios[buckets], bounds, np.float64)
            count += np.diff(bounds)
        return total / np.maximum(count, 1)


def fit_log_ratios(
    raw_docs: DataFrame, trusted_docs: DataFrame, buckets: int = 2**17
) -> np.ndarray:
    """Estimate the log ratios for a :class:`QualityModel` from every ``text`` in both inputs."""
    raw_counts = _bucket_counts(raw_docs, buckets)
    trusted_counts = _bucket_counts(trusted_docs, buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(
        (trusted_counts + _SMOOTHING_COUNT) / (expected_counts + _SMOOTHING_COUNT)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_loss: float = 0.002,
) -> QualityModel:
    """Fit a model with documents labelled 1 as the trusted set and all ``docs`` as the raw corpus.

    ``labels`` has columns ``(doc_id, quality)``. At most ``max_labelled`` labelled documents are
    used. A quarter are held out of the trusted counts to calibrate the threshold, which may reject
    up to a ``max_loss`` fraction of the good held-out documents. With no good documents to
    calibrate on, the model keeps everything.
    """
    labelled = tasks.sample_labelled_texts(docs, labels, "quality", max_labelled)
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    log_ratios = fit_log_ratios(
        docs, labelled.filter(~is_calibration).filter("label = 1")
    )
    calibration_docs = assess_quality(
        labelled.filter(is_calibration), QualityModel(log_ratios)
    )
    scored = (
        calibration_docs.filter("NOT base_failed")
        .select("log_ratio", "label")
        .distinct()
        .toArrow()
    )
    scores = scored["log_ratio"].to_numpy()
    is_good = scored["label"].to_numpy() == 1
    return QualityModel(
        log_ratios, _calibrate_threshold(scores[is_good], scores[~is_good], max_loss)
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics, a ``log_ratio`` score and a ``kept`` flag, based on the full text.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words in 8-word windows that occur at least twice. Texts that are too short or too repetitive
    are flagged ``base_failed`` and never kept; others are kept if they score at or above the
    threshold.

    Null and empty texts get 0 for every metric and fail. Rows are scored independently, so
    duplicates get the same result, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(column: pa.Array) -> tasks.Columns:
        data, bounds = arrays.from_binary(column)
        words = texts.words(column)
        n_repeated = _count_repeated_words(words)
        base_failed = (words.counts < min_words) | (
            100 * n_repeated > max_repeat_percent * words.counts
        )
        scores = broadcast_model.value.scores(column)
        return (
            words.counts,
            arrays.sums(~texts.is_space(data) & (data & 0xC0 != 0x80), bounds),
            arrays.sums(_IS_SYMBOL[data], bounds),
            [
                _count_duplicate_lines(text or b"")
                for text in column.cast(pa.large_binary()).to_pylist()
            ],
            n_repeated,
            base_failed,
            scores,
            ~base_failed & (scores >= broadcast_model.value.threshold),
        )

    return tasks.add_computed_columns(docs, compute_metrics, _OUTPUT_SCHEMA)


def _calibrate_threshold(
    good_scores: np.ndarray, bad_scores: np.ndarray, max_loss: float
) -> float:
    """Return the ``max_loss`` quantile of the good scores minus a safety margin.

    If it is lower, use the midpoint between that quantile and the next bad score below the margin.
    """
    if not len(good_scores):
        return -np.inf
    low_quantile = np.quantile(good_scores, max_loss, method="lower")
    max_threshold = low_quantile - max(
        np.median(good_scores) - low_quantile, _MIN_MARGIN
    )
    rejected_scores = bad_scores[bad_scores < max_threshold]
    return float(
        min(max_threshold, (low_quantile + rejected_scores.max()) / 2)
        if len(rejected_scores)
        else max_threshold
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in tasks.iter_chunks(batches, "text"):
            for buckets, _ in _hashed_ngrams(chunk["text"], n_buckets):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = tasks.map_partitions(
        docs.select("text"), count_ngrams, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _hashed_ngrams(
    column: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text bounds, first for unigrams and then for bigrams.

    All bigrams of two identical tokens share a hash, so repetition is detected even for rare words.
    """
    tokens = texts.tokenize(column)
    starts, bigram_bounds = tokens.windows(2)
    tokens_differ = tokens.hashes[starts] != tokens.hashes[starts + 1]
    bigrams = arrays.rolling_hashes(tokens.hashes, 2)[starts] * tokens_differ
    for hashes, bounds in ((tokens.hashes, tokens.bounds), (bigrams, bigram_bounds)):
        yield ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64), bounds


def _count_repeated_words(words: texts.Tokens) -> np.ndarray:
    starts, bounds = words.windows(REPEAT_WINDOW)
    hashes = arrays.rolling_hashes(words.hashes, REPEAT_WINDOW)[starts]
    window_ids, _ = arrays.factorize(
        hashes + arrays.parent_indices(bounds).view(np.uint64)
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = arrays.span_mask(
        len(words.starts), repeat_starts, repeat_starts + REPEAT_WINDOW
    )
    return arrays.sums(is_repeated, words.bounds)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
