"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest per-character cross-entropy. N-gram counts are
pre-aggregated within each Spark task, so texts are never shuffled and a dominant language does not
become a hot key. Confidence and rejection are calibrated on a held-out fold, using trial models
built from the same counts minus that fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks, texts
from kithnet.llm.kneser_ney import KneserNey, estimate_models
from kithnet.plans.staging import materialize

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10

# Calibration priors for cross-entropy (bits per character) and excess entropy, each weighted as
# one observation. They are the fallback without held-out texts, and matter less as the sample grows.
_PRIOR_ENTROPY, _PRIOR_EXCESS = 6.0, 6.0

# Below roughly this many characters, sampling noise affects cross-entropy more than style does.
_SHORT_TEXT_LENGTH = 100


@dataclass(frozen=True)
class Calibration:
    """Parameters for converting cross-entropies to confidence scores and rejecting outliers."""

    sharpness: float = 1.0
    usual_entropy: dict[str, float] = field(default_factory=dict)
    max_excess: float = _PRIOR_EXCESS


@dataclass(frozen=True)
class LanguageModels:
    """Character models keyed by language, in ascending key order."""

    order: int
    models: dict[str, KneserNey]
    calibration: Calibration = Calibration()

    def cross_entropies(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of bits per character, and the text lengths."""
        ngrams, ngram_indices, bounds = _extract_distinct_ngrams(strings, self.order)
        lengths = np.maximum(np.diff(bounds), 1)
        bits = np.empty((len(strings), len(self.models)))
        for i, model in enumerate(self.models.values()):
            surprisal = -np.log2(model.probabilities(ngrams))
            bits[:, i] = (
                arrays.sums(surprisal[ngram_indices], bounds, np.float64) / lengths
            )
        return bits, lengths


def fit_language_models(
    labelled_docs: DataFrame,
    order: int = 4,
    max_calibration_texts: int = 20_000,
    false_rejection_rate: float = 0.005,
) -> LanguageModels:
    """Fit one model per language on all rows with non-null ``text`` and ``lang``.

    No n-grams are pruned, and the models remain valid until the application ends. Calibration uses
    at most ``max_calibration_texts`` texts and sets the outlier threshold to reject roughly
    ``false_rejection_rate`` of them. Smaller samples give a more lenient threshold.
    """
    docs = labelled_docs.where("text IS NOT NULL AND lang IS NOT NULL").selectExpr(
        "text",
        "string(lang) AS lang",
        f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0 AS spare",
    )
    counts = _count_ngrams(docs, order)
    trial_models = LanguageModels(
        order, _estimate_language_models(counts, "n_trial", order)
    )
    calibration = _calibrate(
        docs.where("spare"), trial_models, max_calibration_texts, false_rejection_rate
    )
    return LanguageModels(
        order, _estimate_language_models(counts, "n", order), calibration
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` and ``rejected``.

    ``lang_pred`` is the most likely trained language, with ties broken by sort order. It is
    ``rejected`` if its probability is at most 0.5 or the text is an outlier for that language.
    Texts that are null, empty or have no letters are rejected with ``und``, score 0 and a null
    cross-entropy, as are all texts if there are no models. Duplicate rows get identical results,
    and empty input produces empty output.
    """

    def predict_batch(column: pa.Array) -> tasks.Columns:
        strings = texts.to_strings(column)
        calibration = models.calibration
        if not models.models:
            return [[value] * len(strings) for value in (UNDETERMINED, 0.0, None, True)]
        no_letters = np.array([not any(map(str.isalpha, text)) for text in strings])
        bits, lengths = models.cross_entropies(strings)
        best_lang = np.array(list(models.models))[bits.argmin(1)]
        min_bits = bits.min(1)
        score = np.where(
            no_letters, 0, _posteriors(bits, lengths, calibration.sharpness).max(1)
        )
        is_outlier = (
            _excess_entropy(min_bits, best_lang, lengths, calibration.usual_entropy)
            > calibration.max_excess
        )
        return (
            np.where(no_letters, UNDETERMINED, best_lang),
            score,
            pa.array(min_bits, mask=no_letters),
            is_outlier | (score <= 0.5),
        )

    prediction_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return tasks.add_computed_columns(docs, predict_batch, prediction_schema)


def _extract_distinct_ngrams(
    strings: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the one ending at each character, and text bounds.

    Texts are lower-cased and left-padded with line feeds to give the first characters a context.
    """
    lowered = [text.lower() for text in strings]
    padding = "\n" * (order - 1)
    code_points = texts.code_points(padding + padding.join(lowered))
    lengths = np.array([len(text) for text in lowered], np.int64)
    starts = arrays.concat_ranges(
        arrays.lengths_to_bounds(lengths + len(padding))[:-1], lengths
    )
    ngram_indices, first_seen = arrays.factorize(
        arrays.rolling_hashes(code_points, order)[starts]
    )
    return (
        code_points[starts[first_seen, None] + np.arange(order)],
        ngram_indices,
        arrays.lengths_to_bounds(lengths),
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return counts as ``(lang, gram, n, n_trial)``; ``n_trial`` excludes the held-out fold."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            groups = (
                batch.select(["lang", "spare"])
                .to_pandas()
                .groupby(["lang", "spare"])
                .indices
            )
            for group_key, row_indices in groups.items():
                for chunk in tasks.iter_chunks([batch.take(row_indices)], "text"):
                    ngrams, ngram_indices, _ = _extract_distinct_ngrams(
                        texts.to_strings(chunk["text"]), order
                    )
                    packed = arrays.to_binary(
                        ngrams.ravel(), 4 * order * np.arange(len(ngrams) + 1)
                    )
                    lang, is_holdout = (
                        pa.repeat(value, len(ngrams)) for value in group_key
                    )
                    yield lang, is_holdout, packed, np.bincount(ngram_indices)

    partial_counts = tasks.map_partitions(
        docs, count_partition, "lang string, spare boolean, gram binary, n bigint"
    )
    aggregations = F.expr("sum(n) AS n"), F.expr("sum(if(spare, 0, n)) AS n_trial")
    return materialize(
        partial_counts.groupBy("lang", "gram").agg(*aggregations), "grams"
    )


def _estimate_language_models(
    counts: DataFrame, count_column: str, order: int
) -> dict[str, KneserNey]:
    def unpack_ngrams(ngrams: pa.Array) -> np.ndarray:
        return arrays.from_binary(ngrams)[0].view(np.uint32).reshape(-1, order)

    model_counts = counts.selectExpr("lang AS model", "gram", f"{count_column} AS n")
    return estimate_models(model_counts, unpack_ngrams)


def _calibrate(
    holdout: DataFrame,
    trial_models: LanguageModels,
    max_texts: int,
    false_rejection_rate: float,
) -> Calibration:
    languages = list(trial_models.models)

    def score_batch(column: pa.Array) -> tasks.Columns:
        bits, lengths = trial_models.cross_entropies(texts.to_strings(column))
        return list(bits), lengths

    # Sample first to avoid scoring the entire held-out fold.
    eligible = holdout.where(F.col("lang").isin(languages)).where("text != ''")
    eligible = eligible.withColumn("draw", F.xxhash64("lang", "text"))
    (cutoff,) = (
        eligible.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_texts)
        .groupBy()
        .max()
        .first()
    )
    sampled_docs = eligible.where(F.col("draw") <= F.lit(cutoff))
    scored = tasks.add_computed_columns(
        sampled_docs, score_batch, "bits array<double>, length bigint"
    )
    sample = (
        scored.select("draw", "lang", "bits", "length")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    labels = np.array(sample["lang"].to_pylist(), str)
    lengths = sample["length"].to_numpy()
    bits = np.array(sample["bits"].to_pylist()).reshape(len(labels), len(languages))
    label_mask = labels[:, None] == np.array(languages, str)

    def log_loss(sharpness: float) -> float:
        # The first term is a prior that prevents overconfidence on a perfectly classified sample.
        likelihoods = _posteriors(bits, lengths, sharpness)[label_mask]
        return abs(np.log(sharpness)) - np.log(likelihoods + 1e-6).sum()

    label_bits = bits[label_mask]
    baselines = {
        lang: _shrunk_quantile(label_bits[labels == lang], 0.5, _PRIOR_ENTROPY)
        for lang in languages
    }
    excess = _excess_entropy(label_bits, labels, lengths, baselines)
    max_excess = _shrunk_quantile(excess, 1 - false_rejection_rate, _PRIOR_EXCESS)
    return Calibration(
        float(min(np.geomspace(0.1, 100, 31), key=log_loss)), baselines, max_excess
    )


def _shrunk_quantile(values: np.ndarray, quantile: float, prior: float) -> float:
    """Return a quantile of ``values``, shrunk towards a ``prior`` weighted as one observation."""
    index = int(np.ceil(quantile * (len(values) - 1)))
    return float(
        (len(values) * np.sort(values)[index : index + 1].sum() + prior)
        / (len(values) + 1)
    )


def _posteriors(bits: np.ndarray, lengths: np.ndarray, sharpness: float) -> np.ndarray:
    entropy_gap = bits - bits.min(1, keepdims=True, initial=np.inf)
    odds = np.exp(-sharpness * entropy_gap / _entropy_spread(lengths)[:, None])
    return odds / odds.sum(1, keepdims=True)


def _excess_entropy(
    bits: np.ndarray,
    langs: np.ndarray,
    lengths: np.ndarray,
    baselines: dict[str, float],
) -> np.ndarray:
    return (
        bits - [baselines.get(lang, _PRIOR_ENTROPY) for lang in langs.tolist()]
    ) / _entropy_spread(lengths)


def _entropy_spread(lengths: np.ndarray) -> np.ndarray:
    """Return the expected spread of cross-entropy at each length, relative to very long texts."""
    return np.sqrt(1 + _SHORT_TEXT_LENGTH / lengths)
