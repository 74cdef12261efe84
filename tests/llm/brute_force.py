"""Brute-force reference implementations of the exact corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby


def sha256(value: bytes | str) -> str:
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def windows(items: Sequence, width: int) -> list:
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def removal_masks(
    rows: list[tuple[int | None, Sequence]], width: int
) -> list[list[bool]]:
    """Return a mask per row flagging items in any window that also occurs in a lower-id row."""
    min_doc_ids = {}
    for doc_id, items in sorted(row for row in rows if row[0] is not None):
        for window in windows(items, width):
            min_doc_ids.setdefault(window, doc_id)
    masks = []
    for doc_id, items in rows:
        masks.append([False] * len(items))
        for i, window in enumerate(windows(items, width) if doc_id is not None else []):
            if min_doc_ids[window] < doc_id:
                masks[-1][i : i + width] = [True] * width
    return masks


def true_runs(mask: list[bool]) -> tuple[tuple[int, int], ...]:
    runs = [
        [i for i, _ in run]
        for is_set, run in groupby(enumerate(mask), lambda x: x[1])
        if is_set
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    return frozenset(windows(tokens, width) or ([tokens] if tokens else []))


def similar_pairs(
    rows: list[tuple], width: int, threshold: str
) -> set[tuple[int, int]]:
    shingle_sets = [
        (doc_id, shingle_set(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    return {
        (min(id_a, id_b), max(id_a, id_b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a
        and b
        and denominator * min(len(a), len(b)) >= numerator * max(len(a), len(b))
        if denominator * (overlap := len(a & b))
        >= numerator * (len(a) + len(b) - overlap)
    }


def components(ids: set[int], pairs: set[tuple[int, int]]) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for id_a, id_b in pairs:
        neighbours[id_a].add(id_b)
        neighbours[id_b].add(id_a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def quality_metrics(text: str | None) -> tuple:
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeat_starts = (
        i for i, ngram in enumerate(windows(tokens, 8)) if ngram_counts[ngram] > 1
    )
    n_repeated = len({i for start in repeat_starts for i in range(start, start + 8)})
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens),
    )


def water_filling_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {source: 0.0 for source in sizes}
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        shares = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
        uncapped -= over_cap
    return targets


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def source_audit(
    rows: list[tuple], min_documents: int, smoothing: int, k: int
) -> list[tuple]:
    """Compare the sources' term distributions per language, given ``(text, lang, source)`` rows."""
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        term_counts[lang or ""][source or ""].update(extract_terms(text))

    def compute_distribution(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    result = []
    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        baseline = compute_distribution(sum(sources.values(), Counter()), vocab)
        distributions = {
            source: compute_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        for source, p in distributions.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocab)
                for other, q in distributions.items()
            }
            del distances[source]
            excess = {
                t: p[t] - baseline[t]
                for t in vocab
                if sources[source][t] and p[t] > baseline[t]
            }
            for section, values, limit in (
                ("pair", distances, None),
                ("term", excess, k),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                result += [
                    (lang, source, section, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(result)


def phrase_counts(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    """Count phrases of up to ``max_words`` words per language, given ``(text, lang)`` rows."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            for width in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    windows(words(segment), width)
                )
    return counts


def collocations(
    rows: list[tuple], max_words: int, min_count: int, k: int
) -> list[tuple]:
    result = []
    for lang, freqs in phrase_counts(rows, max_words).items():
        n_words = sum(count for phrase, count in freqs.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase in freqs if len(phrase) > 1 and freqs[phrase] >= min_count
        }
        nested = {
            subphrase
            for phrase in candidates
            for width in range(2, len(phrase))
            for subphrase in windows(phrase, width)
            if 100 * freqs[phrase] >= 50 * freqs[subphrase]
        }
        scored = []
        for phrase in candidates - nested:
            freq, splits = freqs[phrase], [
                (freqs[phrase[:i]], freqs[phrase[i:]]) for i in range(1, len(phrase))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
            )
            scored.append(
                (
                    " ".join(phrase),
                    freq,
                    left,
                    right,
                    n_words,
                    10**6 * freq * freq // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:k], 1)]
    return sorted(result)
