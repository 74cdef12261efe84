"""Text deobfuscation by noisy-channel decoding.

The channel replaces letters with homoglyphs, inserts separators and repeats letters. The candidate
decodings of each possibly obfuscated character form a lattice. The Viterbi algorithm finds the
most likely path under the channel model and a character language model trained on the corpus, so
"1d10t", "i d i o t" and "idiiiot" are restored while "2024" and "book" are left unchanged.

Costs are negative log probabilities (natural logarithm).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks, texts
from kithnet.llm.kneser_ney import ALPHABET_SIZE, KneserNey, estimate_models
from kithnet.llm.viterbi import ORDER, SILENT, SYMBOLS, decode_best_paths

# Leetspeak substitutions and Cyrillic homoglyphs of Latin letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "і": "i",
    "ѕ": "s",
}
SEPARATORS = " .-_*\u200b"

_SUBSTITUTION_COST = 2.5
_DOUBLED, _STRETCHED = 7.0, 1.0
_SEPARATOR_COST = 0.7
# Cost of decoding a digit or symbol literally, between two letters or at a word boundary.
_LITERAL_INSIDE, _LITERAL_AT_EDGE = 9.0, 3.0

# Cache sizes, which affect performance but not results. The n-gram cache size is prime.
_REMEMBERED_STRETCHES = 200_000
_REMEMBERED_GRAMS = 1_000_003


@dataclass
class Deobfuscator:
    """Decodes obfuscated text using a spelling model. Without a model, it only lowercases."""

    spelling: KneserNey | None
    _decoded: dict[str, str] = field(default_factory=dict, repr=False)

    def restore(self, strings: list[str]) -> list[str]:
        """Return the most likely original of each text, in lowercase."""
        lowered = [text.lower() for text in strings]
        if not self.spelling:
            return lowered
        joined = "\n".join(lowered)
        starts, ends = _find_ambiguous_spans(texts.code_points(joined))
        spans = list(zip(starts.tolist(), ends.tolist()))
        decodings = self._readings([joined[start:end] for start, end in spans])

        bounds = arrays.lengths_to_bounds([len(text) + 1 for text in lowered]).tolist()
        span_bounds = np.searchsorted(starts, bounds).tolist()
        restored = []
        for pos, stop, first, last in zip(
            bounds, bounds[1:], span_bounds, span_bounds[1:]
        ):
            parts = []
            for (start, end), decoding in zip(spans[first:last], decodings[first:last]):
                parts += joined[pos:start], decoding
                pos = end
            restored.append("".join(parts) + joined[pos : stop - 1])
        return restored

    def cost(self, text: str) -> float:
        """Return the negative log-likelihood of lowercase ``text`` under the spelling model."""
        grams = _encode_word_ngrams(
            _build_alphabet().symbols[texts.code_points(text + "\n")]
        )
        return float(_spelling_costs(self.spelling, grams).sum())

    def _readings(self, spans: list[str]) -> list[str]:
        if len(self._decoded) > _REMEMBERED_STRETCHES:
            self._decoded.clear()
        if uncached := [span for span in set(spans) if span not in self._decoded]:
            self._decoded.update(zip(uncached, viterbi(uncached, self.spelling)))
        return [self._decoded[span] for span in spans]


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit a spelling model on all within-word character n-grams in the ``text`` column."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for chunk in tasks.iter_chunks(batches, "text", 4 * tasks.CHUNK_BYTES):
            code_points = texts.code_points(
                "\n".join(texts.to_strings(chunk["text"])).lower() + "\n"
            )
            yield np.unique(
                _encode_word_ngrams(_build_alphabet().symbols[code_points]),
                return_counts=True,
            )

    def unpack(grams: pa.Array) -> np.ndarray:
        return _decode_ngrams(grams.to_numpy())

    partial_counts = tasks.map_partitions(
        docs.select("text"), count_ngrams, "gram bigint, n bigint"
    )
    counts = partial_counts.groupBy("gram").agg(
        F.sum("n").alias("n"), F.lit("spelling").alias("model")
    )
    return Deobfuscator(estimate_models(counts, unpack).get("spelling"))


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add a ``restored`` column with the decoded lowercase ``text``, empty if ``text`` is null."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(deobfuscator)
    return tasks.add_computed_columns(
        docs,
        lambda column: [broadcast_model.value.restore(texts.to_strings(column))],
        "restored string",
    )


def build_lattice(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their channel costs (infinite if not applicable).

    The candidates are the character itself, two possible letter substitutions, and deletion (0).
    """
    observed = _ChannelObservations(code_points)
    candidates = np.column_stack(
        [code_points, _build_alphabet().meant[code_points], np.zeros_like(code_points)]
    )
    costs = np.full(candidates.shape, np.inf)

    # Only words containing a letter can be obfuscated, so plain numbers have a single decoding.
    starts, ends = arrays.find_runs(observed.in_word | observed.spaced)
    pos = arrays.concat_ranges(starts, ends - starts)
    word_ids = arrays.parent_indices(arrays.lengths_to_bounds(ends - starts))
    letter_counts = arrays.lengths_to_bounds(observed.is_letter)
    letter_before, letter_after = np.zeros((2, len(code_points)), bool)
    letter_before[pos], letter_after[pos] = (
        letter_counts[pos] > letter_counts[starts[word_ids]],
        letter_counts[ends[word_ids]] > letter_counts[pos],
    )
    substitutable = observed.look_alike & (letter_before | letter_after)
    costs[:, 1:3] = np.where(
        substitutable[:, None] & (candidates[:, 1:3] > 0), _SUBSTITUTION_COST, np.inf
    )

    edge_costs = np.where(
        observed.repeat | (code_points == ord("!")) & letter_before, 0, _LITERAL_AT_EDGE
    )
    costs[:, 0] = (substitutable & ~observed.is_letter) * np.where(
        letter_before & letter_after, _LITERAL_INSIDE, edge_costs
    )

    elongated = observed.repeat & (
        _shift_right(observed.repeat, 1) | _shift_right(observed.repeat, -1)
    )
    deletable = observed.repeat & (observed.is_letter | substitutable)
    costs[deletable, 3] = np.where(elongated, _STRETCHED, _DOUBLED)[deletable]
    costs[observed.spaced, 3] = _SEPARATOR_COST
    return candidates, costs


def viterbi(spans: list[str], spelling: KneserNey) -> list[str]:
    """Return the minimum-cost decoding of each span, in time linear in its length."""
    code_points = texts.code_points("\n".join(spans) + "\n")
    bounds = arrays.lengths_to_bounds([len(span) + 1 for span in spans])
    candidates, channel_costs = build_lattice(code_points)
    symbols = np.where(
        candidates > 0, _build_alphabet().symbols[candidates].view(np.int8), SILENT
    )
    choices = decode_best_paths(
        symbols, channel_costs, bounds, partial(_spelling_costs, spelling)
    )
    decoded = candidates[np.arange(len(code_points)), choices]
    return decoded[decoded > 0].tobytes().decode("utf-32-le").split("\n")[:-1]


@dataclass(frozen=True)
class _Alphabet:
    """Lookup tables from code point to model symbol, letter substitutions and role flags."""

    symbols: np.ndarray
    meant: np.ndarray
    roles: np.ndarray


_LETTER, _LOOK_ALIKE, _SPACER = 1, 2, 4


@cache
def _build_alphabet() -> _Alphabet:
    code_points = np.arange(ALPHABET_SIZE, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    symbols = (is_letter * (27 + code_points % (SYMBOLS - 27))).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    substitutions = np.zeros((ALPHABET_SIZE, 2), np.uint8)
    for homoglyph, letters in HOMOGLYPHS.items():
        substitutions[ord(homoglyph), : len(letters)] = list(letters.encode())
    roles = (_LETTER * is_letter + _LOOK_ALIKE * (substitutions[:, 0] > 0)).astype(
        np.uint8
    )
    roles[texts.code_points(SEPARATORS)] = _SPACER
    return _Alphabet(symbols, substitutions, roles)


class _ChannelObservations:
    """Per-character masks of possible obfuscations: homoglyphs, repeats and separators."""

    def __init__(self, code_points: np.ndarray):
        roles = _build_alphabet().roles[code_points]
        self.is_letter = roles & _LETTER > 0
        self.look_alike = roles & _LOOK_ALIKE > 0
        self.in_word = self.is_letter | self.look_alike
        # Treat trailing exclamation marks as punctuation rather than homoglyphs.
        is_exclamation = code_points == ord("!")
        is_trailing = is_exclamation & ~_shift_right(self.in_word & ~is_exclamation, -1)
        self.look_alike &= ~is_trailing
        self.in_word &= ~is_trailing
        self.repeat = self.in_word & ~arrays.changes(code_points)
        # A spaced-out word needs at least three isolated characters joined by single separators.
        is_isolated = (
            self.in_word
            & ~_shift_right(self.in_word, 1)
            & ~_shift_right(self.in_word, -1)
        )
        is_gap = (
            (roles == _SPACER)
            & _shift_right(is_isolated, 1)
            & _shift_right(is_isolated, -1)
        )
        self.spaced = is_gap & (_shift_right(is_gap, 2) | _shift_right(is_gap, -2))


def _find_ambiguous_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find ambiguous words. Model context resets after each word, so they decode independently."""
    observed = _ChannelObservations(code_points)
    in_span = observed.in_word | observed.spaced
    has_neighbor = _shift_right(in_span, 1) | _shift_right(in_span, -1)
    ambiguous_positions = np.flatnonzero(
        observed.repeat | observed.spaced | observed.look_alike & has_neighbor
    )
    starts, ends = arrays.find_runs(in_span)
    span_indices = np.unique(np.searchsorted(starts, ambiguous_positions, "right") - 1)
    return starts[span_indices], ends[span_indices]


def _encode_word_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each letter or end-of-word symbol and its within-word context into one integer."""
    grams = symbols.astype(np.uint32)
    previous = _shift_right(symbols, 1)
    is_valid = (symbols > 0) | (previous > 0)
    for distance in range(1, ORDER):
        grams += previous * np.uint32(SYMBOLS**distance)
        previous = _shift_right(symbols, distance + 1) * (previous > 0)
    return grams[is_valid]


def _spelling_costs(spelling: KneserNey, grams: np.ndarray) -> np.ndarray:
    cached_grams, cached_costs = _get_cost_cache(spelling)
    costs = cached_costs[grams % _REMEMBERED_GRAMS]
    is_miss = cached_grams[grams % _REMEMBERED_GRAMS] != grams
    if is_miss.any():
        new_grams, inverse = np.unique(grams[is_miss], return_inverse=True)
        new_costs = -np.log(spelling.probabilities(_decode_ngrams(new_grams)))
        slots, first_indices = np.unique(
            new_grams % _REMEMBERED_GRAMS, return_index=True
        )
        cached_grams[slots], cached_costs[slots] = (
            new_grams[first_indices],
            new_costs[first_indices],
        )
        costs[is_miss] = new_costs[inverse]
    return costs


@lru_cache(maxsize=1)
def _get_cost_cache(spelling: KneserNey) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's direct-mapped cache: the last n-gram stored in each slot and its cost."""
    return np.full(_REMEMBERED_GRAMS, -1), np.zeros(_REMEMBERED_GRAMS)


def _decode_ngrams(grams: np.ndarray) -> np.ndarray:
    return (grams[:, None] // SYMBOLS ** np.arange(ORDER)[::-1] % SYMBOLS).astype(
        np.uint8
    )


def _shift_right(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift ``values`` right by ``offset`` (left if negative), filling with zeros."""
    shifted = np.roll(values, offset)
    shifted[slice(offset) if offset > 0 else slice(offset, None)] = 0
    return shifted
