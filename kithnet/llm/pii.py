"""PII detection and redaction using weak supervision, with no hand-labeled data.

Regex, gazetteer and context labelers vote on every candidate span in the corpus.
:mod:`~kithnet.llm.label_model` estimates their accuracies from their agreement, and the resulting
soft labels train the final span classifier (Ratner et al., "Data Programming", 2016).

The classifier adds a span's feature weights to the label model's log-odds, so it falls back to
that model for vote patterns unseen in the corpus. It trains on each example with all votes and
with each vote masked in turn, so it learns features that compensate when a labeler abstains. Only
vote pattern counts and a bounded sample are collected for fitting.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks, texts
from kithnet.llm.gazetteers import Gazetteers
from kithnet.llm.label_model import LabelModel, fit_label_model
from kithnet.llm.logistic import fit_sparse_logistic, logit, sigmoid
from kithnet.llm.pii_labelers import (
    LABELERS,
    DocumentContext,
    extract_mentions,
    traits,
    votes,
)
from kithnet.llm.pii_patterns import BASE_KINDS, KINDS, find_spans
from kithnet.plans.staging import materialize

# Prior probability that a candidate is PII. It is fixed rather than estimated from the corpus, so
# a name is still detected after training on a corpus with no names.
PRIOR = 0.2

_PATTERN = ["kind", "votes"]
_CANDIDATES = (
    "pii_candidates array<struct<"
    "start: int, end: int, kind: string, votes: array<tinyint>, traits: array<bigint>>>"
)
_SPANS = (
    "pii_spans array<struct<start: int, end: int, kind: string, probability: double>>"
)


class Candidate(NamedTuple):
    """A candidate span with each labeler's vote and its hashed features (``traits``)."""

    start: int
    end: int
    kind: str
    votes: list[int]
    traits: list[int]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model with per-feature ``weights``, fitted on ``examples`` soft-labeled spans."""

    weights: dict[int, float]
    examples: int
    label_model: LabelModel
    gazetteers: Gazetteers

    def probability(self, candidate: Candidate) -> float:
        if candidate.kind in BASE_KINDS:
            return 1.0
        log_odds = logit(PRIOR) + self.label_model.evidence(np.array(candidate.votes))
        return float(
            sigmoid(
                log_odds
                + sum(self.weights.get(feature, 0) for feature in candidate.traits)
            )
        )

    def accept(self, candidates: Iterable[Candidate], threshold: float) -> list[tuple]:
        """Return accepted ``(start, end, kind, probability)``, skipping nested non-base spans."""
        spans, max_end = [], 0
        for candidate in candidates:
            if candidate.kind in BASE_KINDS or candidate.end > max_end:
                if (probability := self.probability(candidate)) >= threshold:
                    spans.append((*candidate[:3], probability))
                    max_end = max(max_end, candidate.end)
        return spans

    def find(self, column: pa.Array, threshold: float = 0.5) -> list[list[tuple]]:
        """Extract candidates from each text and return the accepted spans."""
        return [
            self.accept(candidates, threshold)
            for candidates in extract_candidates(column, self.gazetteers)
        ]

    def judge(self, column: pa.ListArray, threshold: float = 0.5) -> list[list[tuple]]:
        """Classify each text's precomputed candidates and return the accepted spans."""
        candidates_by_doc = (
            [Candidate(**fields) for fields in row] for row in column.to_pylist()
        )
        return [self.accept(candidates, threshold) for candidates in candidates_by_doc]


def extract_candidates(
    column: pa.Array, gazetteers: Gazetteers
) -> list[list[Candidate]]:
    """Return each text's candidates, sorted by start, kind and descending length."""
    strings = texts.to_strings(column)
    candidates_by_doc = []
    for text, spans in zip(strings, find_spans(column, strings)):
        candidates = [
            Candidate(
                m.start,
                m.end,
                m.kind,
                votes(m),
                [_hash_feature(m.kind, f) for f in traits(m)],
            )
            for m in extract_mentions(DocumentContext(text, gazetteers), spans)
        ]
        candidates_by_doc.append(
            sorted(candidates, key=lambda c: (c.start, KINDS.index(c.kind), -c.end))
        )
    return candidates_by_doc


def vote_on_spans(docs: DataFrame, gazetteers: Gazetteers = Gazetteers()) -> DataFrame:
    """Add ``pii_candidates``, which can be persisted to fit and classify without the text."""
    return tasks.add_computed_columns(
        docs, lambda column: [extract_candidates(column, gazetteers)], _CANDIDATES
    )


def fit_span_classifier(
    docs: DataFrame, gazetteers: Gazetteers = Gazetteers(), max_examples: int = 8_000
) -> SpanClassifier:
    """Extract candidates from every ``text`` in ``docs`` and fit with :func:`fit_on_votes`."""
    return fit_on_votes(
        vote_on_spans(docs.select("text"), gazetteers), gazetteers, max_examples
    )


def fit_on_votes(
    candidates_df: DataFrame,
    gazetteers: Gazetteers = Gazetteers(),
    max_examples: int = 8_000,
) -> SpanClassifier:
    """Fit the label model on all candidates and the classifier on up to ``max_examples``.

    Candidates are deduplicated by kind, votes and features so duplicated text doesn't dominate.
    """
    spans = candidates_df.selectExpr("inline(pii_candidates)").select(
        "kind", "votes", "traits"
    )
    spans = materialize(spans.distinct(), "candidates")
    pattern_counts = materialize(
        spans.groupBy("kind", "votes").agg(F.expr("count(*) n")), "patterns"
    )
    rows = sorted(pattern_counts.collect())
    kinds = np.array([KINDS.index(row.kind) for row in rows], np.int64)
    counts = np.array([row.n for row in rows], np.int64)
    model = fit_label_model(_vote_matrix(rows), counts, kinds, kinds < len(BASE_KINDS))

    # Hash times pattern count approximates a span's rank within its pattern, so rare patterns are
    # sampled too. The broadcast table is bounded by the number of possible vote combinations.
    sample_rank = F.expr("n * double(shiftrightunsigned(xxhash64(traits), 1))")
    spans_with_counts = spans.filter(~F.col("kind").isin(BASE_KINDS)).join(
        F.broadcast(pattern_counts), _PATTERN
    )
    examples = (
        spans_with_counts.orderBy(sample_rank, *_PATTERN).limit(max_examples).collect()
    )
    return SpanClassifier(
        _fit_weights(examples, model), len(examples), model, gazetteers
    )


def classify_candidates(
    candidates_df: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Like :func:`find_pii`, but takes the output of :func:`vote_on_spans`."""
    classifier_bc = candidates_df.sparkSession.sparkContext.broadcast(classifier)

    def classify(column: pa.Array) -> tasks.Columns:
        return [classifier_bc.value.judge(column, threshold)]

    return tasks.add_computed_columns(
        candidates_df, classify, _SPANS, ["pii_candidates"]
    ).drop("pii_candidates")


def find_pii(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``pii_spans``: the PII detected in each full ``text``, sorted by start and kind.

    Offsets are in code points, with an exclusive end. Valid emails, IP addresses, card numbers and
    international phone numbers are always included with probability 1. Other kinds must score at
    least ``threshold``. Runtime is linear in text length, and null or empty text has no spans.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)
    return tasks.add_computed_columns(
        docs, lambda column: [classifier_bc.value.find(column, threshold)], _SPANS
    )


def redact_pii(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge under the first placeholder. Nulls and text without spans are unchanged.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)

    def redact(column: pa.Array) -> tasks.Columns:
        return [_redact_column(column, classifier_bc.value.find(column, threshold))]

    return tasks.add_computed_columns(docs, redact, "text string")


def redact_voted(
    candidates_df: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Like :func:`redact_pii`, but reuses the candidates from :func:`vote_on_spans`."""
    classifier_bc = candidates_df.sparkSession.sparkContext.broadcast(classifier)

    def redact(column: pa.Array, candidates: pa.ListArray) -> tasks.Columns:
        return [
            _redact_column(column, classifier_bc.value.judge(candidates, threshold))
        ]

    redacted = tasks.add_computed_columns(
        candidates_df, redact, "text string", ["text", "pii_candidates"]
    )
    return redacted.drop("pii_candidates")


def _redact_column(column: pa.Array, spans: list[list[tuple]]) -> pa.Array:
    redacted = list(map(_redact_text, texts.to_strings(column), spans))
    return pa.array(redacted, mask=column.is_null().to_numpy(zero_copy_only=False))


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for start, end, kind, _ in spans:
        if start >= offset:
            parts += text[offset:start], f"[{kind.upper()}]"
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def _fit_weights(examples: list[Row], model: LabelModel) -> dict[int, float]:
    """Fit the feature weights that best recover the soft labels when one vote is masked."""
    vote_matrix = _vote_matrix(examples)
    example_idx, masked_idx = np.nonzero(vote_matrix)
    augmented = np.concatenate(
        [
            vote_matrix,
            vote_matrix[example_idx]
            * (np.arange(len(LABELERS)) != masked_idx[:, None]),
        ]
    )
    example_idx = np.concatenate([np.arange(len(examples)), example_idx])
    log_odds = logit(PRIOR) + model.evidence(augmented)

    features = [examples[i].traits for i in example_idx]
    feature_hashes, feature_idx = np.unique(
        np.fromiter(chain(*features), np.int64), return_inverse=True
    )
    bounds = arrays.lengths_to_bounds(list(map(len, features)))
    weights = fit_sparse_logistic(
        feature_idx, bounds, log_odds, sigmoid(log_odds[example_idx]), penalty=2.0
    )
    return dict(zip(feature_hashes.tolist(), weights.tolist()))


def _hash_feature(kind: str, feature: str) -> int:
    return zlib.crc32(f"{kind} {feature}".encode())


def _vote_matrix(rows: list[Row]) -> np.ndarray:
    return np.array([row.votes for row in rows], np.int64).reshape(-1, len(LABELERS))
