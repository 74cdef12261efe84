"""PII detection patterns: strict base matches, plus looser candidates for a model to classify.

All offsets are in code points, and every pattern runs in time linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from kithnet.llm import pii_grammar as grammar


class Span(NamedTuple):
    start: int
    end: int
    kind: str


@dataclass(frozen=True)
class _SpanMatcher:
    """Regex matcher. ``pattern`` runs only on texts that match ``hint``, a vectorised prefilter."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.accepts(match[0]):
                yield Span(*match.span(), self.kind)


def extract_digits(value: str) -> str:
    return "".join(filter("0123456789".__contains__, value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_plausible_name(value: str) -> bool:
    """Reject long runs of capitalised words (likely headings) and repeats of a single word."""
    words = [
        word.lower().rstrip(",")
        for word in value.split(" ")
        if word not in grammar.PARTICLES
    ]
    return len(words) <= 6 and len(set(words)) > 1


# The look-behinds only avoid retrying inside a run when the pattern already failed at its start.
_BASE_MATCHERS = (
    _SpanMatcher(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _SpanMatcher("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    _SpanMatcher("card", "[0-9]", r"[0-9](?:[ -]?[0-9]++)++", _is_card),
    _SpanMatcher(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: 9 <= len(extract_digits(v)) <= 15,
    ),
)

_CANDIDATE_MATCHERS = (
    _SpanMatcher(
        "spelled_email",
        r"(?i)[\[({]at[\])}]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[({]at[\])}] ?[\w-]++(?:(?: ?[\[({]dot[\])}] ?|\.)[\w-]++)+",
    ),
    _SpanMatcher(
        "ipv6",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!:?\w)",
    ),
    _SpanMatcher(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}[0-9])?\b",
    ),
    _SpanMatcher(
        "local_phone",
        "[0-9][ ./-][0-9]",
        r"(?<![\w.-])(?:(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|(?<![0-9] )0[0-9]{1,4}(?:[ ./-][0-9]{2,8}+){1,4}+"
        r"|(?<![0-9] )[6-9][0-9]{2}(?: [0-9]{2,3}+){2,3}+)\b",
        lambda value: 9 <= len(extract_digits(value)) <= 14,
    ),
    _SpanMatcher(
        "id_number",
        "[0-9]",
        r"(?<![\w.-])(?:[0-9]{4}(?: [0-9]{4}){3}|[0-9]++(?:[./-][0-9]++)++|[0-9]{4,}+)\b",
    ),
    _SpanMatcher(
        "secret",
        r"[0-9=:]|[A-Z]{16}",
        r"""(?<=\w ?[=:] ?["']?)[\w+/@!.-]{5,}[\w+/@-]"""
        r"|(?<![\w-])(?=[\w-]*?(?:[0-9]|[A-Z]{16}))[A-Za-z0-9_-]{16,}+(?!\w)",
    ),
    _SpanMatcher("address", grammar.NUMBER_FIRST_HINT, grammar.NUMBER_FIRST),
    _SpanMatcher("address", grammar.STREET_FIRST_HINT, grammar.STREET_FIRST),
    _SpanMatcher("address", grammar.POST_BOX_HINT, grammar.POST_BOX),
    _SpanMatcher("name", grammar.NAME_HINT, grammar.NAME, _is_plausible_name),
    _SpanMatcher(
        "name", grammar.SURNAME_FIRST_HINT, grammar.SURNAME_FIRST, _is_plausible_name
    ),
)

BASE_KINDS = [matcher.kind for matcher in _BASE_MATCHERS]
KINDS = list(
    dict.fromkeys(matcher.kind for matcher in _BASE_MATCHERS + _CANDIDATE_MATCHERS)
)


def find_spans(column: pa.Array, texts: list[str]) -> list[list[Span]]:
    """Return each text's base spans and candidates not nested in one, sorted by start and kind."""
    spans_by_row: list[list[Span]] = [[] for _ in texts]
    rows_by_hint = {}
    filled_column = column.fill_null("")
    for matcher in _BASE_MATCHERS + _CANDIDATE_MATCHERS:
        if matcher.hint not in rows_by_hint:
            rows_by_hint[matcher.hint] = np.flatnonzero(
                pc.match_substring_regex(filled_column, matcher.hint)
            )
        for row in rows_by_hint[matcher.hint]:
            spans_by_row[row] += matcher.spans(texts[row])
    return [_drop_nested_spans(spans) if spans else spans for spans in spans_by_row]


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    result, base_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind in BASE_KINDS:
            base_end = max(base_end, span.end)
        elif span.end <= base_end or result and result[-1][:2] == span[:2]:
            continue
        result.append(span)
    return result
