"""Toxicity scoring that is robust to obfuscated spellings.

Each text is first deobfuscated (see :mod:`kithnet.llm.deobfuscation`). Its *terms* are its
distinct words, their stems and its distinct bigrams. A term's *evidence* is the log-likelihood
ratio of its occurrence in toxic versus clean training documents.

The score is the maximum of two probabilities. The first comes from a logistic regression on the
highest-evidence words and the evidence density, fitted with leave-one-out counts. The second lets
a single word that is very rare in clean documents flag a text of any length. Every term with
positive evidence is stored in :mod:`~kithnet.llm.shards` that executors write and read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks, texts
from kithnet.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from kithnet.llm.logistic import fit_logistic, sigmoid
from kithnet.llm.shards import ShardedTable, write_sharded
from kithnet.plans.staging import materialize_measured

_STEM_BYTES = (4, 5, 6, 7)
_MIN_TOXIC_COUNT = 2
_COUNTS = "key bigint, toxic bigint, clean bigint"

# Feature order: intercept and length, then evidence density and the evidence of the top words.
_NEUTRAL_FEATURES, _STRONGEST = 2, 3
_FEATURES = _NEUTRAL_FEATURES + 1 + _STRONGEST

# In a large vocabulary, some terms look toxic by chance. Smooth each term with a prior of a few
# documents, and subtract several standard errors from its evidence.
_PRIOR_DOCUMENTS, _STANDARD_ERRORS = 2.0, 3.0
_UNSEEN_CLEAN_DOCUMENTS = 8.0


class Occurrences(NamedTuple):
    """Term hashes with their starting word and text indices, and distinct word counts per text.

    For terms found in the model, ``counts`` holds their toxic and clean counts.
    """

    term: np.ndarray
    is_stem: np.ndarray
    word: np.ndarray
    text: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray | None = None


@dataclass(frozen=True)
class TermCounts:
    """Term counts in toxic and clean documents, with the document total for each class."""

    table: ShardedTable
    all_toxic: int
    all_clean: int

    def occurrences(self, column: pa.Array) -> Occurrences:
        """Extract terms from deobfuscated texts, keeping those found in the count table."""
        terms = _extract_terms(column)
        matched, counts = self.table.find(terms.term)
        return Occurrences(
            *(field[matched] for field in terms[:4]), terms.lengths, counts.T
        )

    def features(
        self, matches: Occurrences, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build one feature row per text. With training ``labels``, use leave-one-out counts."""
        toxic, clean = matches.counts
        if labels is not None:
            group_ids, _ = arrays.factorize(matches.term + matches.text.view(np.uint64))
            own_counts = np.bincount(group_ids)[group_ids]
            is_toxic = labels[matches.text]
            toxic = toxic - own_counts * is_toxic
            clean = clean - own_counts * (1 - is_toxic)
        evidence = self.evidence(toxic, clean)

        # Deduplicate by word, keeping the term with the highest evidence.
        order = np.flatnonzero(evidence > 0)
        order = order[np.lexsort((-evidence[order], matches.text[order]))]
        order = order[arrays.factorize(matches.word[order])[1]]
        text_idx = matches.text[order]
        evidence = evidence[order]
        size = 1 + matches.lengths / 100
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        top_evidence = np.zeros((len(size), _STRONGEST))
        is_top = rank < _STRONGEST
        top_evidence[text_idx[is_top], rank[is_top]] = evidence[is_top]
        density = np.bincount(text_idx, np.maximum(evidence - 1, 0), len(size)) / size
        return np.column_stack(
            [np.ones(len(size)), np.log(size), np.log1p(density), top_evidence]
        )

    def evidence(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return a conservative estimate of each term's log-likelihood ratio from its counts."""
        prior = _PRIOR_DOCUMENTS / max(self.all_toxic + self.all_clean, 1)
        ratio = (toxic / max(self.all_toxic, 1) + prior) / (
            clean / max(self.all_clean, 1) + prior
        )
        lower_bound = np.log(ratio) - _STANDARD_ERRORS / np.sqrt(np.maximum(toxic, 1))
        return lower_bound * (toxic >= _MIN_TOXIC_COUNT)

    def sufficiency(self, matches: Occurrences) -> np.ndarray:
        """Return each text's highest toxicity probability based on a single word or bigram."""
        toxic, clean = matches.counts
        expected_toxic = (clean + 1) * self.all_toxic / max(self.all_clean, 1)
        probs = (toxic - expected_toxic) / (toxic + clean + _UNSEEN_CLEAN_DOCUMENTS)
        max_probs = np.zeros(len(matches.lengths))
        np.maximum.at(max_probs, matches.text, probs * ~matches.is_stem)
        return max_probs


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    counts: TermCounts
    weights: np.ndarray

    def scores(self, restored: pa.Array) -> np.ndarray:
        matches = self.counts.occurrences(restored)
        logistic_scores = sigmoid((self.counts.features(matches) * self.weights).sum(1))
        return np.maximum(logistic_scores, self.counts.sufficiency(matches))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000
) -> ToxicityModel:
    """Fit the deobfuscator on all of ``docs`` and the classifier on ``labels`` ``(doc_id, toxic)``.

    The classifier trains on at most ``max_labelled`` documents. With none, every text scores 0.5.
    """
    deobfuscator = fit_deobfuscator(docs)
    labelled = tasks.sample_labelled_texts(docs, labels, "toxic", max_labelled)
    examples, totals = materialize_measured(
        _deduplicate_examples(labelled, deobfuscator),
        "examples",
        all_toxic="count_if(label = 1)",
        all_clean="count_if(label = 0)",
    )
    counts, scoring_counts = _count_terms(examples, totals)

    def featurize(chunk: pa.RecordBatch) -> tasks.Columns:
        matches = counts.occurrences(chunk["text"])
        chunk_labels = chunk["label"].to_numpy()
        return [
            list(
                np.column_stack([counts.features(matches, chunk_labels), chunk_labels])
            )
        ]

    sample = tasks.map_chunks(examples, featurize, "row array<double>").toArrow()
    rows = (
        sample["row"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES + 1)
    )
    rows = rows[np.lexsort(rows.T)]
    return ToxicityModel(
        deobfuscator, scoring_counts, _fit_weights(rows[:, :-1], rows[:, -1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` for the full ``text``, and ``predicted`` (1 if score >= threshold, else 0).

    Scoring is linear in text length. Null and empty texts are scored as having no evidence. Rows
    are scored independently, so duplicates get the same score and empty input gives empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> tasks.Columns:
        restored = broadcast.value.deobfuscator.restore(texts.to_strings(column))
        scores = broadcast.value.scores(pa.array(restored, pa.large_string()))
        return scores, (scores >= threshold).astype(np.int32)

    return tasks.add_computed_columns(docs, score, "score double, predicted int")


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, constraining evidence weights to >= 0 and all others to <= 0."""
    active = np.ones(_FEATURES, bool)
    signs = np.where(np.arange(_FEATURES) < _NEUTRAL_FEATURES, -1, 1)
    while True:
        weights = fit_logistic(features * active, labels, penalty=0.1)
        if (signs * weights).min() >= 0:
            return weights
        active[(signs * weights).argmin()] = False


def _deduplicate_examples(labelled: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return deobfuscated ``(label, text)`` rows with near-duplicates removed within each label.

    Otherwise every word of a repeated toxic text would look toxic. Two texts are near-duplicates
    if they have the same MinHash over five-word shingles.
    """
    broadcast = labelled.sparkSession.sparkContext.broadcast(deobfuscator)

    def restore_and_hash(chunk: pa.RecordBatch) -> tasks.Columns:
        restored = pa.array(
            broadcast.value.restore(texts.to_strings(chunk["text"])), pa.large_string()
        )
        words = texts.tokenize(restored, marks=False)
        starts, bounds = words.windows(5)
        sketch = arrays.sums(words.hashes, words.bounds, np.uint64)
        sketch[np.diff(bounds) > 0] = np.iinfo(np.uint64).max
        np.minimum.at(
            sketch,
            arrays.parent_indices(bounds),
            arrays.rolling_hashes(words.hashes, 5)[starts],
        )
        return chunk["label"], sketch.view(np.int64), restored

    restored = tasks.map_chunks(
        labelled, restore_and_hash, "label int, sketch bigint, text string"
    )
    return (
        restored.groupBy("label", "sketch")
        .agg(F.max("text").alias("text"))
        .drop("sketch")
    )


def _count_terms(
    examples: DataFrame, totals: dict[str, int]
) -> tuple[TermCounts, TermCounts]:
    """Return counts for terms in toxic examples, and the positive-evidence subset for scoring."""

    def write_counts(df: DataFrame) -> tuple[DataFrame, ShardedTable]:
        materialized, metrics = materialize_measured(df, "terms", n="count(*)")
        return materialized, write_sharded(materialized, metrics["n"])

    def count_for_label(
        label: int, vocabulary: ShardedTable | None = None
    ) -> DataFrame:
        def count_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
            terms, n = np.unique(_extract_terms(chunk["text"]).term, return_counts=True)
            selected = vocabulary.find(terms)[0] if vocabulary else slice(None)
            return (
                terms[selected].view(np.int64),
                n[selected] * label,
                n[selected] * (1 - label),
            )

        return tasks.map_chunks(
            examples.filter(f"label = {label}"), count_chunk, _COUNTS
        )

    def sum_by_key(partials: DataFrame) -> DataFrame:
        return partials.groupBy("key").agg(
            F.expr("sum(toxic) toxic"), F.expr("sum(clean) clean")
        )

    frequent, table = write_counts(
        sum_by_key(count_for_label(1)).filter(f"toxic >= {_MIN_TOXIC_COUNT}")
    )
    combined, table = write_counts(
        sum_by_key(frequent.union(count_for_label(0, vocabulary=table)))
    )
    counts = TermCounts(table, **totals)

    def filter_by_evidence(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for batch in batches:
            evidence = counts.evidence(
                batch["toxic"].to_numpy(), batch["clean"].to_numpy()
            )
            yield batch.filter(evidence > 0).columns

    _, scoring_table = write_counts(
        tasks.map_partitions(combined, filter_by_evidence, _COUNTS)
    )
    return counts, replace(counts, table=scoring_table)


def _extract_terms(column: pa.Array) -> Occurrences:
    """Extract hashed words, bigrams and stems from deobfuscated texts."""
    words = texts.tokenize(column, marks=False)
    text_idx = arrays.parent_indices(words.bounds)

    def deduplicate(
        hashes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = indices[
            arrays.factorize(hashes[indices] + text_idx[indices].view(np.uint64))[1]
        ]
        return hashes[indices], indices

    groups = [
        deduplicate(arrays.rolling_hashes(words.hashes, n), words.windows(n)[0])
        for n in (1, 2)
    ]
    unigram_idx = groups[0][1]
    n_ngrams = len(groups[0][1]) + len(groups[1][1])
    prefixes = arrays.sliding_uint64_view(words.data)[words.starts[unigram_idx]]
    for length in _STEM_BYTES:
        has_stem = words.ends[unigram_idx] - words.starts[unigram_idx] > length
        groups.append(
            (
                arrays.mix64(prefixes[has_stem] & arrays.BYTE_PREFIX_MASKS[length]),
                unigram_idx[has_stem],
            )
        )
    terms, word_idx = map(np.concatenate, zip(*groups))
    lengths = np.bincount(text_idx[unigram_idx], minlength=len(column))
    return Occurrences(
        terms, np.arange(len(terms)) >= n_ngrams, word_idx, text_idx[word_idx], lengths
    )
