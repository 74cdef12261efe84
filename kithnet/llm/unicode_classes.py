"""Pin the letter and number classes to Unicode 16.0, whichever version ``regex`` implements.

Token ids depend on which characters the split pattern treats as letters, so they would otherwise
change with every Unicode release that adds letters. tiktoken splits using Unicode 16.0.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import regex

# Letters (L) and numbers (N) added in Unicode 15.1 and 16.0, as hexadecimal ranges. With these,
# the Unicode databases of Python 3.12 to 3.14 all yield the 16.0 classes.
_ADDED_RANGES = {
    "L": """
        1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
        1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
        18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D
    """,
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}

# One character per class (letter, number, neither) whose class is stable across Unicode versions.
_REPRESENTATIVE_CHARS = {"L": "字", "N": "²", None: ""}


@cache
def stand_ins() -> dict[int, str]:
    """Map each code point that ``regex`` classifies differently to a character of its 16.0 class."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    expected = {
        c: kind
        for c in all_chars
        if (kind := unicodedata.category(c)[0]) in _ADDED_RANGES
    }
    for kind, ranges in _ADDED_RANGES.items():
        for bounds in (part.split("-") for part in ranges.split()):
            expected |= dict.fromkeys(
                all_chars[int(bounds[0], 16) : int(bounds[-1], 16) + 1], kind
            )
    actual = {
        c: kind
        for kind in _ADDED_RANGES
        for c in regex.findall(rf"\p{{{kind}}}", all_chars)
    }
    return {
        ord(c): _REPRESENTATIVE_CHARS[expected.get(c)]
        for c, _ in expected.items() ^ actual.items()
    }
